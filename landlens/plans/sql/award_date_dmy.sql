-- ISO award dates rewritten as zero-padded day/month/year text.
SELECT row_id, ingested_at,
  strftime(CASE WHEN regexp_full_match(date_award, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date_award, '%Y-%m-%d') END, '%d/%m/%Y') AS award_date
FROM land_sale
