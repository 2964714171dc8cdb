-- Addresses inside the box north 1.5, south 1.2, east 104.0, west 103.6 (inclusive).
SELECT address_dwid, latitude, longitude FROM address_point
WHERE latitude BETWEEN 1.2 AND 1.5 AND longitude BETWEEN 103.6 AND 104.0
  AND NOT isnan(latitude) AND NOT isnan(longitude)
