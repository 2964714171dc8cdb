-- Address values starting with a lower-case ASCII letter, per audited column.
SELECT 'zone' AS column_name, address_dwid FROM address_point WHERE regexp_matches(zone, '^[a-z]')
UNION ALL SELECT 'region', address_dwid FROM address_point WHERE regexp_matches(region, '^[a-z]')
UNION ALL SELECT 'address_text', address_dwid FROM address_point WHERE regexp_matches(address_text, '^[a-z]')
