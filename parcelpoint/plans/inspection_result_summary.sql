SELECT i.inspection_code, i.result, c.is_final, c.code_type, i.n
FROM (SELECT inspection_code, result, count(*) AS n FROM inspections GROUP BY ALL) i
LEFT JOIN inspection_codes c ON i.inspection_code = c.inspection_code
