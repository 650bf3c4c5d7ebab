SELECT object_id, x, y FROM address_sites WHERE x IS NOT NULL
