SELECT * FROM (SELECT p.base_id, m.issue_date AS m_issue_date, m.co_date AS m_co_date, m.void_date AS m_void_date,
    a.permit_no AS a_permit_no, a.issue_date AS a_issue_date, a.void_date AS a_void_date
  FROM permits p
  LEFT JOIN master_permits m ON p.base_id = m.base_id
  LEFT JOIN assoc_permits a ON p.base_id = a.base_id) j WHERE year(coalesce(m_issue_date, a_issue_date)) > 2014
