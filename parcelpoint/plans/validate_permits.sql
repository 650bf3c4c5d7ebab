SELECT base_id, issues FROM (
  SELECT base_id, list_sort(list_filter([
    CASE WHEN (length(trim(parcel_no, ' ')) = 0 OR parcel_no IS NULL) THEN 'blank_parcel' END,
    CASE WHEN NOT (length(trim(parcel_no, ' ')) = 0 OR parcel_no IS NULL) AND (starts_with(parcel_no, ' ') OR ends_with(parcel_no, ' ')) THEN 'padded_parcel' END,
    CASE WHEN (length(trim(addr_number, ' ')) = 0 OR addr_number IS NULL) THEN 'no_number' END,
    CASE WHEN (length(trim(street, ' ')) = 0 OR street IS NULL) THEN 'no_street' END,
    CASE WHEN (length(trim(city, ' ')) = 0 OR city IS NULL) THEN 'no_city' END,
    CASE WHEN (length(trim(zip, ' ')) = 0 OR zip IS NULL) THEN 'blank_zip' END,
    CASE WHEN NOT (length(trim(zip, ' ')) = 0 OR zip IS NULL) AND NOT regexp_full_match(zip, '[0-9]{5}') THEN 'zip_format' END,
    CASE WHEN (geocoded_at IS NULL AND x IS NOT NULL) OR (geocoded_at IS NOT NULL AND x IS NULL) THEN 'half_state' END
  ], lambda v: v IS NOT NULL)) AS issues
  FROM permits) q
WHERE len(issues) > 0
