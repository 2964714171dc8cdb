-- Row 2 of each tender table appended to row 1 and removed, where a table has both.
WITH p AS (SELECT a.doc_id, a.page_no, a.table_no, a.cells AS c1, b.cells AS c2
  FROM tender_row a JOIN tender_row b USING (doc_id, page_no, table_no) WHERE a.row_no = 1 AND b.row_no = 2)
SELECT r.doc_id, r.page_no, r.table_no, r.row_no,
  CASE WHEN r.row_no = 1 AND p.c1 IS NOT NULL THEN list_transform(range(1, greatest(len(p.c1), len(p.c2)) + 1),
         lambda i: coalesce(p.c1[i], '') || coalesce(p.c2[i], '')) ELSE r.cells END AS cells
FROM tender_row r LEFT JOIN p USING (doc_id, page_no, table_no)
WHERE NOT (r.row_no = 2 AND p.c1 IS NOT NULL)
