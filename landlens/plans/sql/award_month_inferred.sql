-- Month key of each sale row's award date, trying day/month/year, ISO and day-month-name forms in turn.
WITH p AS (SELECT row_id, ingested_at, coalesce(
  CASE WHEN regexp_full_match(date_award, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_award, '%d/%m/%Y') END,
  CASE WHEN regexp_full_match(date_award, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(date_award, '%Y-%m-%d') END,
  CASE WHEN regexp_full_match(lower(date_award), '[0-9]{1,2} (january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{4}')
       THEN try_strptime(lower(date_award), '%d %B %Y') END) AS d FROM land_sale)
SELECT row_id, ingested_at, CAST(strftime(d, '%Y%m') AS INTEGER) AS month_index FROM p
