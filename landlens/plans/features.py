"""Tables that models and appraisers start from: features of sale records, and comparable sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landlens.functions.categories import land_use_regroup, project_type_regroup
from landlens.functions.dates import parse_date, time_diff, time_index_inferred
from landlens.functions.geo import valid_point
from landlens.functions.text import strip_whitespace
from landlens.operators import distance as D
from landlens.operators import records as R
from landlens.operators.numbering import group_medians
from landlens.session import fresh_path
from landlens.sources.tables import read_table


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's latest version with its metrics filled, stored because several joins start from it."""
    path = fresh_path(spark, "latest_sales")
    latest = R.latest_versions(read_table(spark, data_dir, "land_sale"), versions_col=None)
    R.balance_metrics(latest).write.parquet(path)
    return spark.read.parquet(path)


def sale_feature_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per sale record with what a price model learns from, written as a table.

    Metrics, categories and dates come from the record's latest version; region and zone from
    the first address within 3,000 m; ``station_m`` is the distance to the nearest rail station
    within 5,000 m, and ``amenity_count`` the number of points of interest within 2,000 m (NULL
    without valid coordinates). What is not found is NULL; every record is kept.
    """
    records = _latest(spark, data_dir)
    sites = records.select("row_id", "latitude", "longitude")
    pois = read_table(spark, data_dir, "poi_point", ["poi_id", "poi_type", "latitude", "longitude"])
    addresses = read_table(spark, data_dir, "address_point", ["address_dwid", "region", "zone", "latitude", "longitude"])
    zones = D.region_zone(sites, addresses, "row_id", 3000.0, first_only=True).select("row_id", "region", "zone")
    stations = D.nearest_distance(
        D.distance_pairs(sites, pois.where("poi_type = 'mrt_station'"), "row_id", "poi_id", 5000.0), "station_m")
    amenities = D.distance_pairs(sites, pois, "row_id", "poi_id", 2000.0).groupBy("poi_a").agg(
        F.count(F.lit(1)).alias("amenities"))
    features = records.select(
        "row_id", "site_area_sqm", "gpr", "gfa_sqm", land_use_regroup("land_use_type").alias("land_use_group"),
        project_type_regroup("project_type").alias("project_group"), R.award_month_col(records).alias("award_month_index"),
        time_diff("close_date_index", "launch_date_index", "D").alias("tender_days"),
        valid_point("latitude", "longitude").alias("located"), "successful_price")
    joined = (features.join(zones, "row_id", "left")
                      .join(stations.withColumnRenamed("poi_a", "row_id"), "row_id", "left")
                      .join(amenities.withColumnRenamed("poi_a", "row_id"), "row_id", "left"))
    out = out or fresh_path(spark, "sale_features")
    joined.select(
        "row_id", "site_area_sqm", "gpr", "gfa_sqm", "land_use_group", "project_group", "award_month_index",
        "tender_days", "region", "zone", "station_m",
        F.when(F.col("located"), F.coalesce("amenities", F.lit(0))).alias("amenity_count"), "successful_price",
    ).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sale_comparables(spark: SparkSession, data_dir: str, limit_m: float = 5000.0) -> DataFrame:
    """For each sale record, the parcels within ``limit_m`` that were launched before it.

    Their number, the nearest distance, the shortest time between the launches in days, and the
    mean price per square metre of floor area of those that have both. Records without any are
    absent; a record without a valid launch date has none and is none.
    """
    price = F.col("successful_price") / F.when(F.col("gfa_sqm") != 0, F.col("gfa_sqm"))
    sales = _latest(spark, data_dir).select(
        "row_id", "latitude", "longitude", F.unix_date(parse_date(F.col("launch_date_index").cast("string"), "%Y%m%d"))
        .alias("launched"), F.when(~F.isnan(price), price).alias("price")).where("launched is not null")
    earlier = sales.withColumnsRenamed({"launched": "launched_before", "price": "price_before"})
    pairs = D.distance_pairs(sales, earlier, "row_id", "row_id", limit_m, master_carry=["launched"],
                             ref_carry=["launched_before", "price_before"]).where("launched_before < launched")
    return pairs.groupBy(F.col("poi_a").alias("row_id")).agg(
        F.count(F.lit(1)).alias("earlier_sales"), F.min("distance_m").alias("nearest_m"),
        F.min(F.col("launched") - F.col("launched_before")).cast("double").alias("latest_gap_days"),
        F.avg("price_before").alias("mean_price_per_sqm"))


def sale_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, floor area and median price per square metre by region, land use and award year.

    Only sales with a price, a floor area and a readable award date count. ``price_change`` compares
    with the latest earlier year of the same region and land use. NULL is a region or land use of
    its own.
    """
    group = ["region", "land_use_group", "award_year"]
    latest = R.latest_versions(read_table(spark, data_dir, "land_sale"), versions_col=None)
    years = latest.select("row_id", time_index_inferred("date_award", "Y", dayfirst=True).alias("award_year"))
    region = F.lower(strip_whitespace("region"))
    sales = sale_feature_table(spark, data_dir).where(
        " and ".join(f"{c} > 0 and {c} < double('inf')" for c in ("successful_price", "gfa_sqm"))).join(
        years.where("award_year is not null"), "row_id").select(
        "row_id", F.when(region != "", region).alias("region"), "land_use_group", "award_year", "gfa_sqm",
        (F.col("successful_price") / F.col("gfa_sqm")).alias("price_per_sqm"))
    totals = sales.groupBy(*group).agg(F.count(F.lit(1)).alias("sales"), F.sum("gfa_sqm").alias("gfa_sqm"))
    medians = group_medians(sales, group, "price_per_sqm", "row_id").toDF(*[f"median_{c}" for c in group], "price_per_sqm")
    same = [F.col(c).eqNullSafe(F.col(f"median_{c}")) for c in group]
    before = F.lag("price_per_sqm").over(Window.partitionBy(*group[:2]).orderBy("award_year"))
    return totals.join(medians, same[0] & same[1] & same[2]).select(
        *group, "sales", "gfa_sqm", "price_per_sqm", (F.col("price_per_sqm") / before - 1).alias("price_change"))
