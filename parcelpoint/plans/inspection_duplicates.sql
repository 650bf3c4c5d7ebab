SELECT insp_req_id, permit_no, inspection_code, result, requested_at, count(*) AS copies
FROM inspections GROUP BY ALL HAVING count(*) >= 2
