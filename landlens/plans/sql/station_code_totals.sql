-- Per station name (bracket groups removed), the total number of line codes, on each of its rows.
WITH g AS (SELECT poi_id, poi_name, regexp_extract_all(poi_name, '\(([^\n]*?)\)', 1)[1] AS grp FROM poi_point),
c AS (SELECT poi_id, poi_name, string_split(regexp_replace(regexp_replace(grp, '[0-9]', '', 'g'), ' */ *', '/', 'g'), '/') AS codes
      FROM g WHERE grp IS NOT NULL),
k AS (SELECT poi_id, regexp_replace(poi_name, ' ?\([^\n]*?\) ?', '', 'g') AS station, codes
      FROM c WHERE list_bool_and(list_transform(codes, lambda x: length(x) = 2)))
SELECT poi_id, station, codes, CAST(sum(len(codes)) OVER (PARTITION BY station) AS BIGINT) AS line_count FROM k
