SELECT i.insp_req_id, i.permit_no, i.inspection_code, i.result, c.code_type
FROM inspections i
JOIN inspection_codes c ON i.inspection_code = c.inspection_code
WHERE c.is_final = 1 AND c.code_type <> 1
