-- Each tender table row followed by a split-row fragment (blank share >= 0.7) gets the fragment's cells appended.
WITH r AS (SELECT *, len(list_filter(cells, lambda x: x = '')) / len(cells) >= 0.7 AS frag FROM tender_row),
w AS (SELECT *, lead(cells) OVER t AS next_cells, lead(frag) OVER t AS next_frag FROM r
      WINDOW t AS (PARTITION BY doc_id, page_no, table_no ORDER BY row_no))
SELECT doc_id, page_no, table_no, row_no,
  CASE WHEN next_frag THEN list_transform(range(1, greatest(len(cells), len(next_cells)) + 1),
         lambda i: coalesce(cells[i], '') || coalesce(next_cells[i], '')) ELSE cells END AS cells
FROM w
