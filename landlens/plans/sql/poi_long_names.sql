-- Points of interest whose name has at least 25 characters.
SELECT poi_id FROM poi_point WHERE length(poi_name) >= 25
