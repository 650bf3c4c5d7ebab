SELECT inspection_code, count(*) AS n, count(DISTINCT permit_no) AS permits
FROM inspections WHERE inspection_code NOT IN (SELECT inspection_code FROM inspection_codes)
GROUP BY inspection_code
