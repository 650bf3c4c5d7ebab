SELECT base_id, parcel_no FROM permits WHERE length(trim(parcel_no, ' ')) > 0
