-- Most similar known address text (score >= 0.7) for each requested address, comparing every pair.
WITH q AS (SELECT DISTINCT address FROM geocode_request WHERE address IS NOT NULL),
v AS (SELECT DISTINCT address_text FROM address_point WHERE address_text IS NOT NULL),
s AS (SELECT address, address_text AS match,
  CASE WHEN greatest(length(address), length(address_text)) = 0 THEN 1.0
       ELSE 1 - levenshtein(address, address_text) / greatest(length(address), length(address_text)) END AS score
  FROM q, v)
SELECT address, match, score FROM s WHERE score >= 0.7
QUALIFY row_number() OVER (PARTITION BY address ORDER BY score DESC, match) = 1
