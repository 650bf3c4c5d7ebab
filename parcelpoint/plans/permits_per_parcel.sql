SELECT parcel_no, count(*) AS n FROM permits WHERE length(trim(parcel_no, ' ')) > 0 GROUP BY parcel_no
