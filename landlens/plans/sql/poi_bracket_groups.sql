-- Contents of each parenthesised group of a point-of-interest name, within one line.
SELECT poi_id, regexp_extract_all(poi_name, '\(([^\n]*?)\)', 1) AS groups FROM poi_point
