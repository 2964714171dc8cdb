-- Geocoded coordinates of each distinct request address from the best gazetteer candidate, with the region retry.
WITH best AS (SELECT query, latitude, longitude FROM gazetteer_hit
  QUALIFY row_number() OVER (PARTITION BY query ORDER BY candidate_rank, latitude, longitude) = 1),
pairs AS (SELECT DISTINCT address, region FROM geocode_request WHERE address IS NOT NULL),
first AS (SELECT p.*, b.latitude AS lat1, b.longitude AS lon1,
  (b.latitude BETWEEN 1 AND 35 AND b.longitude BETWEEN 103 AND 135) AS inside
  FROM pairs p LEFT JOIN best b ON b.query = p.address),
second AS (SELECT f.*, b.latitude AS lat2, b.longitude AS lon2 FROM first f
  LEFT JOIN best b ON NOT f.inside AND b.query = f.address || ',' || f.region)
SELECT address, region,
  CASE WHEN inside THEN lat1 ELSE lat2 END AS latitude, CASE WHEN inside THEN lon1 ELSE lon2 END AS longitude,
  CASE WHEN inside THEN 'address' WHEN lat2 IS NOT NULL THEN 'address_region' END AS source
FROM second
