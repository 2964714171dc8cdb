-- Numbers at positions 1 and 3 among the digit runs of each request address.
WITH n AS (
  SELECT request_id, address,
         regexp_full_match(address, '[\s\x0b\x{a0}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0b\x{a0}]*') AS lit,
         list_transform(regexp_extract_all(address, '[0-9]+'), lambda x: CAST(x AS DOUBLE)) AS nums
  FROM geocode_request)
SELECT request_id,
       CASE WHEN address IS NULL THEN NULL
            WHEN lit THEN [TRY_CAST(regexp_replace(address, '^[\s\x0b\x{a0}]+|[\s\x0b\x{a0}]+$', '', 'g') AS DOUBLE)]
            ELSE list_filter(nums, lambda x, i: i IN (1, 3)) END AS numbers
FROM n
