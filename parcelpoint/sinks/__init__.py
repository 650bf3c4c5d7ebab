"""Writers: the permit write-back, the rejects log and the notification outbox."""
