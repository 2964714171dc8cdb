-- Share of cells exactly equal to '' in each tender table row.
SELECT doc_id, page_no, table_no, row_no,
  CASE WHEN len(cells) > 0 THEN len(list_filter(cells, lambda x: x = '')) / len(cells) END AS potential_split_row
FROM tender_row
