-- Names without parentheses, and without whole groups plus one space on either side.
SELECT poi_id, replace(replace(poi_name, '(', ''), ')', '') AS no_brackets,
       regexp_replace(poi_name, ' ?\([^\n]*?\) ?', '', 'g') AS no_groups
FROM poi_point
