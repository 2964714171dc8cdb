-- Land-use group of each sale row from keyword substrings of the lower-cased text.
WITH t AS (SELECT row_id, ingested_at, land_use_type, lower(land_use_type) AS l FROM land_sale),
k AS (SELECT *,
  (SELECT bool_or(contains(l, w)) FROM unnest(['residential','condo','hdb','apartment','apt','executive condo','ec',
   'flat','landed','terrace','bungalow','condo-w-house','detach-house','apt-w-house','landed-housing-group',
   'semid-house','cluster-house','terrace-house']) AS u(w)) AS r,
  contains(l, 'commercial') OR contains(l, 'recreation') AS c FROM t)
SELECT row_id, ingested_at, land_use_type,
  CASE WHEN land_use_type IS NULL OR land_use_type = '' THEN NULL
       WHEN (r AND c) OR contains(l, 'mix') OR contains(l, 'white') THEN 'mixed'
       WHEN r THEN 'residential' WHEN c THEN 'commercial' ELSE 'others' END AS land_use_group
FROM k
