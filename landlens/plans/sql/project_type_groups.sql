-- Project group of each sale row: a leading two-letter code, else keyword substrings of its letters.
WITH t AS (SELECT row_id, ingested_at, project_type,
  regexp_replace(project_type, '[^\p{L}]', '', 'g') AS letters FROM land_sale),
k AS (SELECT *, lower(letters) AS l,
  (SELECT bool_or(contains(lower(letters), w)) FROM unnest(['residential','condo','hdb','apartment','apt',
   'executive condo','ec','flat','landed','terrace','bungalow','condo-w-house','detach-house','apt-w-house',
   'landed-housing-group','semid-house','cluster-house','terrace-house']) AS u(w)) AS r,
  contains(lower(letters), 'commercial') OR contains(lower(letters), 'recreation') AS c FROM t)
SELECT row_id, ingested_at, project_type,
  CASE WHEN project_type IS NULL OR project_type = '' THEN NULL
       WHEN left(letters, 2) = 'CO' THEN 'condo' WHEN left(letters, 2) = 'AP' THEN 'apt'
       WHEN left(letters, 2) = 'LP' THEN 'landed' WHEN left(letters, 2) = 'FT' THEN 'flat'
       WHEN left(letters, 2) = 'BH' THEN 'bungalow' WHEN left(letters, 2) = 'TH' THEN 'terrace'
       WHEN left(letters, 2) = 'EC' THEN 'exec condo'
       WHEN (r AND c) OR contains(l, 'mix') OR contains(l, 'white') THEN 'mixed'
       WHEN r THEN 'condo' WHEN c THEN 'commercial' WHEN contains(l, 'hotel') THEN 'hotel' ELSE 'others' END
       AS project_group
FROM k
