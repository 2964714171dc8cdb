-- Numbers in every table cell: a whole decimal literal as itself, else every unsigned decimal run.
WITH c AS (
  SELECT doc_id, page_no, table_no, row_no, CAST(generate_subscripts(cells, 1) AS INTEGER) AS cell_no,
         unnest(cells) AS cell
  FROM tender_row),
l AS (
  SELECT *, regexp_full_match(cell, '[\s\x0b\x{a0}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0b\x{a0}]*') AS lit,
         TRY_CAST(regexp_replace(cell, '^[\s\x0b\x{a0}]+|[\s\x0b\x{a0}]+$', '', 'g') AS DOUBLE) AS v
  FROM c)
SELECT doc_id, page_no, table_no, row_no, cell_no,
       CASE WHEN cell IS NULL THEN NULL WHEN lit THEN [v]
            ELSE list_transform(regexp_extract_all(cell, '[0-9]*\.?[0-9]+'), lambda x: TRY_CAST(x AS DOUBLE)) END AS numbers
FROM l
