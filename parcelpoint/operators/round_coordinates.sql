SELECT object_id,
  TRY_CAST(round_even(x, 0) AS INTEGER) AS rx,
  TRY_CAST(round_even(y, 0) AS INTEGER) AS ry,
  TRY_CAST(round_even(x, 0) AS INTEGER) IS NOT NULL AND TRY_CAST(round_even(y, 0) AS INTEGER) IS NOT NULL AS ok
FROM address_sites
