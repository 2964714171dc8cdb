"""Each job agrees with an independent brute-force statement of it in DuckDB."""

from __future__ import annotations

import pytest

from landlens.functions.categories import land_use_regroup, project_type_regroup
from landlens.plans import features, locations, places, sales, tenders
from landlens.plans.checks import check_sql

from conftest import SF, assert_same_rows

CASES = [
    (locations.site_nearest_address, "poi_nearest_address"),
    (locations.sale_poi_pairs, "sale_poi_pairs"),
    (locations.sale_poi_nearest, "sale_poi_nearest"),
    (locations.sale_nearest_poi, "sale_nearest_poi_ids"),
    (locations.sale_poi_first, "sale_poi_first"),
    (locations.poi_region_zone, "poi_first_address_zone"),
    (locations.sale_zone_pairs, "sale_zone_pairs"),
    (locations.sale_nearest_station, "sale_nearest_station"),
    (locations.sale_amenity_distances, "sale_amenity_distances"),
    (locations.address_box_filter, "addresses_in_box"),
    (sales.latest_sales, "sale_latest_versions"),
    (sales.award_time_index, "award_period_keys"),
    (sales.award_time_index_inferred, "award_month_inferred"),
    (sales.award_date_reformat, "award_date_dmy"),
    (sales.tender_period, "tender_period_days"),
    (sales.name_hash_id, "sale_name_hash"),
    (sales.land_use_group, "land_use_groups"),
    (sales.project_type_group, "project_type_groups"),
    (sales.balance_metrics, "balanced_metrics"),
    (sales.sale_text_length_profile, "sale_text_lengths"),
    (sales.sale_text_length_findings, "sale_text_length_extremes"),
    (sales.name_slug_id, "sale_name_slug"),
    (sales.name_reduce_space, "sale_name_spaces"),
    (places.poi_bracketed, "poi_bracket_groups"),
    (places.poi_without_brackets, "poi_names_unbracketed"),
    (sales.rename_columns, "sale_columns_renamed"),
    (sales.align_columns, "sale_columns_aligned"),
    (places.request_address_numbers, "request_numbers_kept"),
    (tenders.cell_numbers, "cell_number_lists"),
    (tenders.cell_numbers_joined, "cell_numbers_joined"),
    (tenders.fifth_cell_gfa_gpr, "fifth_cell_split"),
    (sales.tender_lead_time, "tender_lead_days"),
    (places.station_counts, "station_code_totals"),
    (sales.parcel_id, "sale_parcel_ids"),
    (sales.sale_id, "sale_ids"),
    (places.poi_long_names, "poi_long_names"),
    (places.address_case_audit, "address_lower_case_starts"),
    (places.geocode_lookup, "request_best_location"),
    (places.address_closest_name, "request_closest_address"),
    (places.station_codes, "station_codes"),
    (tenders.page_scan, "pages_after_first"),
    (tenders.row_split_score, "row_blank_share"),
    (tenders.split_rows_merged, "split_rows_appended"),
    (tenders.row_pair_merged, "row_pair_appended"),
    (tenders.tables_combined, "documents_stacked"),
    (sales.sale_version_changes, "sale_version_changes"),
    (sales.sale_id_conflicts, "sale_id_conflicts"),
    (features.sale_comparables, "sale_comparables"),
]


def test_feature_table_matches(spark, duck):
    got = features.sale_feature_table(spark, SF)
    groups = sales.latest_sales(spark, SF).select(
        "row_id", land_use_regroup("land_use_type").alias("land_use_group"),
        project_type_regroup("project_type").alias("project_group"))
    assert_same_rows(got.select(groups.columns), groups.toPandas())
    assert_same_rows(got.drop("land_use_group", "project_group"), duck.sql(check_sql("sale_features")).df())
