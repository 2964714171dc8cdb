-- Parcel names with space runs collapsed and whitespace (Unicode included) stripped from both ends.
SELECT row_id, ingested_at,
       regexp_replace(regexp_replace(land_parcel_name, ' {2,}', ' ', 'g'),
                      '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
                      '', 'g') AS name
FROM land_sale
