-- The fifth cell's numbers (',' ignored) read as a floor area (above 200) or a plot ratio, or both.
WITH r AS (SELECT doc_id, page_no, table_no, row_no, cells[5] AS cell FROM tender_row WHERE len(cells) >= 5),
l AS (
  SELECT *, regexp_full_match(cell, '[\s\x0b\x{a0}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0b\x{a0}]*') AS lit
  FROM r),
n AS (
  SELECT doc_id, page_no, table_no, row_no,
         CASE WHEN cell IS NULL THEN NULL
              WHEN lit THEN [TRY_CAST(regexp_replace(cell, '^[\s\x0b\x{a0}]+|[\s\x0b\x{a0}]+$', '', 'g') AS DOUBLE)]
              ELSE list_transform(regexp_extract_all(replace(cell, ',', ''), '[0-9]*\.?[0-9]+'), lambda x: TRY_CAST(x AS DOUBLE))
         END AS nums
  FROM l)
SELECT doc_id, page_no, table_no, row_no,
       CASE WHEN len(nums) = 1 AND nums[1] > 200 THEN nums[1] WHEN len(nums) = 2 THEN nums[1] END AS gfa_sqm,
       CASE WHEN len(nums) = 1 AND nums[1] <= 200 THEN nums[1] WHEN len(nums) = 2 THEN nums[2] END AS gpr
FROM n
