-- Every (column, extreme, record) whose text length is the column's shortest or longest.
WITH long AS (
    SELECT 'land_parcel_name' AS column_name, row_id, length(land_parcel_name) AS len
    FROM land_sale WHERE land_parcel_name IS NOT NULL
    UNION ALL
    SELECT 'land_use_type', row_id, length(land_use_type) FROM land_sale WHERE land_use_type IS NOT NULL
    UNION ALL
    SELECT 'project_type', row_id, length(project_type) FROM land_sale WHERE project_type IS NOT NULL
),
bounds AS (SELECT column_name, min(len) AS lo, max(len) AS hi FROM long GROUP BY column_name)
SELECT DISTINCT l.column_name, 'low' AS extreme, l.row_id
FROM long l JOIN bounds b ON l.column_name = b.column_name AND l.len = b.lo
UNION
SELECT DISTINCT l.column_name, 'high' AS extreme, l.row_id
FROM long l JOIN bounds b ON l.column_name = b.column_name AND l.len = b.hi
