-- Five land_sale columns under their new names.
SELECT row_id, date_award AS award_date, site_area_sqm AS area, gfa_sqm AS gfa, gpr AS plot_ratio, latitude AS lat
FROM land_sale
