-- Every version of a sale record after its first: the columns that changed and the hours since the one before.
WITH v AS (SELECT DISTINCT * FROM land_sale),
n AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY ingested_at) AS k FROM v)
SELECT b.row_id, b.ingested_at, b.source_file,
  list_filter([
    CASE WHEN a.land_parcel_name IS DISTINCT FROM b.land_parcel_name THEN 'land_parcel_name' END,
    CASE WHEN a.latitude IS DISTINCT FROM b.latitude THEN 'latitude' END,
    CASE WHEN a.longitude IS DISTINCT FROM b.longitude THEN 'longitude' END,
    CASE WHEN a.date_award IS DISTINCT FROM b.date_award THEN 'date_award' END,
    CASE WHEN a.launch_date_index IS DISTINCT FROM b.launch_date_index THEN 'launch_date_index' END,
    CASE WHEN a.close_date_index IS DISTINCT FROM b.close_date_index THEN 'close_date_index' END,
    CASE WHEN a.site_area_sqm IS DISTINCT FROM b.site_area_sqm THEN 'site_area_sqm' END,
    CASE WHEN a.gpr IS DISTINCT FROM b.gpr THEN 'gpr' END,
    CASE WHEN a.gfa_sqm IS DISTINCT FROM b.gfa_sqm THEN 'gfa_sqm' END,
    CASE WHEN a.land_use_type IS DISTINCT FROM b.land_use_type THEN 'land_use_type' END,
    CASE WHEN a.project_type IS DISTINCT FROM b.project_type THEN 'project_type' END,
    CASE WHEN a.num_bids IS DISTINCT FROM b.num_bids THEN 'num_bids' END,
    CASE WHEN a.successful_price IS DISTINCT FROM b.successful_price THEN 'successful_price' END
  ], lambda x: x IS NOT NULL) AS changed,
  (epoch_us(b.ingested_at) - epoch_us(a.ingested_at)) / 3600000000.0 AS hours
FROM n a JOIN n b ON a.row_id = b.row_id AND b.k = a.k + 1
