-- Month, day and year keys of each sale row's award date read as day/month/year.
WITH p AS (SELECT row_id, ingested_at,
  CASE WHEN regexp_full_match(date_award, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN try_strptime(date_award, '%d/%m/%Y') END AS d FROM land_sale)
SELECT row_id, ingested_at, CAST(strftime(d, '%Y%m') AS INTEGER) AS month_index,
       CAST(strftime(d, '%Y%m%d') AS INTEGER) AS day_index, CAST(strftime(d, '%Y') AS INTEGER) AS year_index
FROM p
