SELECT DISTINCT base_id, issue_date, co_date, void_date FROM master_permits
