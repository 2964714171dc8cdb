-- Distinct tender pages from page 2 to the end.
SELECT DISTINCT doc_id, page_no, text FROM tender_page WHERE page_no >= 2
