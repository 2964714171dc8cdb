-- Tables of each tender document stacked in page, table and row order, numbered from 0 and padded to the widest row.
WITH w AS (SELECT *, max(len(cells)) OVER (PARTITION BY doc_id) AS width,
  row_number() OVER (PARTITION BY doc_id ORDER BY page_no, table_no, row_no) - 1 AS new_row FROM tender_row)
SELECT doc_id, CAST(new_row AS INTEGER) AS row_no,
  list_concat(cells, list_transform(range(width - len(cells)), lambda i: NULL::VARCHAR)) AS cells
FROM w
