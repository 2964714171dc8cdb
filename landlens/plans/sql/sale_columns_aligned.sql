-- land_sale in the published column order, with the columns it lacks as typed NULLs.
SELECT CAST(NULL AS VARCHAR) AS sg_gls_id, CAST(NULL AS VARCHAR) AS land_parcel_id, row_id, land_parcel_name,
       CAST(NULL AS INTEGER) AS award_month_index, site_area_sqm, gpr, gfa_sqm, land_use_type,
       CAST(NULL AS VARCHAR) AS zone, CAST(NULL AS VARCHAR) AS region, successful_price
FROM land_sale
