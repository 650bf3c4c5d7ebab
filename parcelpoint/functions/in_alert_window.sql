SELECT DISTINCT requested_at AS ts,
  (hour(requested_at) = 7 OR hour(requested_at) = 14) AND minute(requested_at) < 30 AS in_window
FROM inspections WHERE requested_at IS NOT NULL
