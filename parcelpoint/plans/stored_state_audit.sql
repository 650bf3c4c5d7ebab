SELECT base_id, issues FROM (
  SELECT base_id, list_sort(list_filter([
    CASE WHEN x IS NOT NULL AND geocoded_at IS NULL THEN 'x_without_time' END,
    CASE WHEN geocoded_at IS NOT NULL AND x IS NULL THEN 'time_without_x' END,
    CASE WHEN geocoded_at IS NOT NULL AND x = 0 THEN 'zero_x_stored' END,
    CASE WHEN geocoded_at IS NOT NULL AND x IS NOT NULL AND address_x IS NOT NULL AND parcel_x IS NOT NULL
      AND CAST(x AS DOUBLE) <> CASE WHEN address_x <> 0 THEN round_even(address_x, 0) ELSE round_even(parcel_x, 0) END
      THEN 'x_not_from_pair' END,
    CASE WHEN geocoded_at IS NOT NULL AND (geocoded_parcel IS NULL OR geocoded_address IS NULL) THEN 'missing_fingerprint' END
  ], lambda v: v IS NOT NULL)) AS issues
  FROM permits) q
WHERE len(issues) > 0
