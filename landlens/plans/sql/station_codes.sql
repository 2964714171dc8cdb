-- Line codes from the first bracket group of each station-like name, kept when every code has two characters.
WITH g AS (SELECT poi_id, poi_name, regexp_extract_all(poi_name, '\(([^\n]*?)\)', 1)[1] AS grp FROM poi_point),
c AS (SELECT poi_id, poi_name, string_split(regexp_replace(regexp_replace(grp, '[0-9]', '', 'g'), ' */ *', '/', 'g'), '/') AS codes
      FROM g WHERE grp IS NOT NULL)
SELECT poi_id, poi_name, codes FROM c WHERE list_bool_and(list_transform(codes, lambda x: length(x) = 2))
