SELECT * FROM inspections WHERE result IN ('A', 'P')
