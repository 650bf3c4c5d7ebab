SELECT p.base_id, m.issue_date AS m_issue_date, m.co_date AS m_co_date, m.void_date AS m_void_date
FROM permits p LEFT JOIN master_permits m ON p.base_id = m.base_id
