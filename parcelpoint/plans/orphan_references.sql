SELECT 'master_without_permit' AS "check", count(*) AS n FROM master_permits WHERE base_id NOT IN (SELECT base_id FROM permits)
UNION ALL SELECT 'assoc_without_permit', count(*) FROM assoc_permits WHERE base_id NOT IN (SELECT base_id FROM permits)
UNION ALL SELECT 'inspection_without_permit', count(*) FROM inspections i WHERE NOT EXISTS (SELECT 1 FROM assoc_permits a WHERE a.permit_no = i.permit_no)
UNION ALL SELECT 'inspection_unknown_code', count(*) FROM inspections i WHERE NOT EXISTS (SELECT 1 FROM inspection_codes c WHERE c.inspection_code = i.inspection_code)
UNION ALL SELECT 'parcel_without_shape', count(*) FROM permits p WHERE length(trim(p.parcel_no, ' ')) > 0
  AND NOT EXISTS (SELECT 1 FROM parcel_shapes s WHERE s.pin = p.parcel_no)
