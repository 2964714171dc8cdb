"""Jobs over land-sale records: versions, ids, imputation, schema, categories, dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.functions.categories import land_use_regroup, project_type_regroup
from landlens.functions.dates import (parse_date, parse_form, parse_time_by_source, reformat_date, strptime_pattern,
                                      time_diff, time_index, time_index_inferred)
from landlens.functions.text import hash_id, reduce_space, slug_id
from landlens.operators import records as R
from landlens.operators.quality import text_length_findings
from landlens.operators.quality import text_length_profile as length_profile
from landlens.session import fresh_path
from landlens.sources.tables import check_stored_columns, read_table, schema_of
from landlens.streaming.jobs import COMPACT_EVERY, sale_records_upsert, stream_source
from landlens.streaming.store import ChangeLog, Commits

# Text columns of sale rows covered by the length audits.
AUDITED_TEXT = ["land_parcel_name", "land_use_type", "project_type"]
# Columns every sale-record load needs.
SALE_REQUIRED = ["row_id", "land_parcel_name", "latitude", "longitude", "date_award", "site_area_sqm",
                 "gpr", "gfa_sqm", "successful_price", "land_use_type", "ingested_at", "source_file"]
# A renaming applied by the rename job: old names and new names, paired by position.
RENAME_OLD = ["date_award", "site_area_sqm", "gfa_sqm", "gpr", "latitude"]
RENAME_NEW = ["award_date", "area", "gfa", "plot_ratio", "lat", "ignored_extra"]

# How deliveries write their time, by a part of the file's name, and how times are printed.
SOURCE_TIMES = {"manual": "%A, %d %B %Y %I:%M %p", "legacy": "%Y%j%H%M%S%f"}
DEFAULT_TIME = "%Y%m%d %H%M%S"
TIME_LABEL = "%a %Y-%j %H:%M:%S.%f"


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "land_sale")


def _master(spark: SparkSession, data_dir: str):
    return R.master_schema(read_table(spark, data_dir, "master_column"))


def latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each sale record, with the number of distinct versions."""
    return R.latest_versions(_sales(spark, data_dir))


def latest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, latitude, longitude) of each record's latest version.

    Versions are ranked as in ``latest_versions``, whose ranking starts with the
    ordering columns and then the coordinates, so the winner's coordinates are decided
    by that prefix alone: only six columns are read, and repeats need no removal
    because they do not change a maximum.
    """
    rank = [*R.SALE_ORDER, "latitude", "longitude"]
    rows = read_table(spark, data_dir, "land_sale", ["row_id", *rank])
    best = F.max_by(F.struct("latitude", "longitude"), F.struct(*rank))
    return rows.groupBy("row_id").agg(best.alias("b")).select("row_id", "b.latitude", "b.longitude")


def sale_latest_versions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge land-sale deliveries into the current table of latest versions; return it.

    Each run stores only the rows not delivered before (an anti-join on every column,
    NULLs equal), and upserts the records they touch: a newer version replaces the
    stored one, an older one changes nothing, and the version count grows by the new
    distinct rows. Both writes of a run become visible together when the run is marked
    committed, so a stopped run is redone without loss or double counting, and running
    again over the same input changes nothing.
    """
    root = root or fresh_path(spark, "sale_latest_versions")
    commits = Commits(spark, f"{root}/_commits")
    done = commits.committed()
    batch = commits.next_batch()
    delivered = ChangeLog(spark, f"{root}/delivered", "row_id")
    current = ChangeLog(spark, f"{root}/current", "row_id")
    rows = _sales(spark, data_dir).dropDuplicates()
    if done:
        seen = spark.read.option("basePath", f"{root}/delivered").parquet(
            *[f"{root}/delivered/batch={b}" for b in done]).drop("batch")
        # Only the history of the records delivered now is compared on all columns.
        touched = rows.select(F.col("row_id").alias("touched")).distinct()
        seen = seen.join(touched, F.col("row_id").eqNullSafe(F.col("touched")), "left_semi")
        same = [rows[c].eqNullSafe(seen[c]) for c in rows.columns]
        cond = same[0]
        for c in same[1:]:
            cond = cond & c
        rows = rows.join(seen, cond, "left_anti")
    delivered.write(rows, batch)
    new_rows = spark.read.parquet(f"{root}/delivered/batch={batch}")
    current.write(R.merge_versions(new_rows, current.read(done) if done else None), batch)
    commits.commit(batch)
    current.compact_every(batch, COMPACT_EVERY)
    return current.read([*done, batch])


def sale_records_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Latest version per record, ids, imputed metrics, master schema and land-use group,
    written as a table (replacing any previous one) and read back."""
    check_stored_columns(spark, data_dir, "land_sale", SALE_REQUIRED)
    check_stored_columns(spark, data_dir, "master_column", ["column_pos", "column_name", "data_type"])
    sales = _sales(spark, data_dir)
    schema = _master(spark, data_dir)
    latest = R.latest_versions(sales, versions_col=None)
    prepared = R.preprocess_sales(latest, schema, cast=True)
    out = out or fresh_path(spark, "sale_records")
    prepared.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sale_records_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Prepared sale records kept current from land_sale read as a stream."""
    root = root or fresh_path(spark, "sale_records_stream")
    source = stream_source(spark, f"{data_dir.rstrip('/')}/land_sale.parquet", schema_of("land_sale"))
    records = sale_records_upsert(spark, source, root, _master(spark, data_dir), f"{root}/_checkpoint")
    return records.read()


def preprocess_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every land_sale row prepared: ids, imputation, master schema and types, land use."""
    return R.preprocess_sales(_sales(spark, data_dir), _master(spark, data_dir), cast=True)


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """land_sale conformed to the master columns, NULL-filled, existing types kept."""
    return R.align_columns(_sales(spark, data_dir), _master(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    out = R.rename_columns(_sales(spark, data_dir), RENAME_OLD, RENAME_NEW)
    return out.select("row_id", "award_date", "area", "gfa", "plot_ratio", "lat")


def balance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    out = R.balance_metrics(_sales(spark, data_dir))
    return out.select("row_id", "ingested_at", "site_area_sqm", "gpr", "gfa_sqm")


def parcel_id(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sales(spark, data_dir)
    return df.select("row_id", "ingested_at", R.parcel_id_col(df).alias("land_parcel_id"))


def sale_id(spark: SparkSession, data_dir: str) -> DataFrame:
    out = R.derive_ids(_sales(spark, data_dir), keep_month=True)
    return out.select("row_id", "ingested_at", "land_parcel_id", "award_month_index", "sg_gls_id")


def land_use_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales(spark, data_dir).select("row_id", "ingested_at", "land_use_type",
                                          land_use_regroup("land_use_type").alias("land_use_group"))


def project_type_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales(spark, data_dir).select("row_id", "ingested_at", "project_type",
                                          project_type_regroup("project_type").alias("project_group"))


def name_hash_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales(spark, data_dir).select("row_id", "ingested_at", hash_id("land_parcel_name").alias("id"))


def name_slug_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales(spark, data_dir).select("row_id", "ingested_at", slug_id("land_parcel_name").alias("id"))


def name_reduce_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales(spark, data_dir).select("row_id", "ingested_at", reduce_space("land_parcel_name").alias("name"))


def award_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, day and year keys of the award date read as day/month/year."""
    c = F.col("date_award")
    return _sales(spark, data_dir).select(
        "row_id", "ingested_at", time_index(c, "%d/%m/%Y", "M").alias("month_index"),
        time_index(c, "%d/%m/%Y", "d").alias("day_index"), time_index(c, "%d/%m/%Y", "Y").alias("year_index"))


def award_time_index_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales(spark, data_dir).select(
        "row_id", "ingested_at", time_index_inferred(F.col("date_award"), "M", dayfirst=True).alias("month_index"))


def award_date_reformat(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales(spark, data_dir).select(
        "row_id", "ingested_at", reformat_date(F.col("date_award"), "%Y-%m-%d", "%d/%m/%Y").alias("award_date"))


def delivery_times(deliveries: DataFrame) -> DataFrame:
    """Delivery times that each source wrote in its own format, as a time and in one printed form.

    ``deliveries`` has ``time_text`` beside ``row_id``, ``ingested_at`` and ``source_file``; rows that
    repeat the first two are copies. Times that don't fit their source's format are NULL.
    """
    times = deliveries.dropDuplicates(["row_id", "ingested_at"]).select(
        "row_id", "ingested_at", "time_text",
        parse_time_by_source("time_text", "source_file", SOURCE_TIMES, DEFAULT_TIME).alias("delivered_at"))
    return times.withColumn("label", F.date_format("delivered_at", strptime_pattern(TIME_LABEL)[2]))


def tender_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close minus launch date of every row, in days and in weeks."""
    return _sales(spark, data_dir).select(
        "row_id", "ingested_at", time_diff("close_date_index", "launch_date_index", "D").alias("days"),
        time_diff("close_date_index", "launch_date_index", "W").alias("weeks"))


def tender_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record (latest version): tender period and days from close to award."""
    latest = R.latest_versions(_sales(spark, data_dir), versions_col=None)
    award = parse_date(F.col("date_award"), "%d/%m/%Y")
    close = parse_form(F.col("close_date_index").cast("string"), "yyyyMMdd")
    return latest.select(
        "row_id", time_diff("close_date_index", "launch_date_index", "D").alias("tender_days"),
        (F.unix_date(award) - F.unix_date(close)).cast("double").alias("award_lag_days"))


def sale_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each later delivery of a sale record changed, and how long after the version before."""
    return R.version_changes(_sales(spark, data_dir)).select("row_id", "ingested_at", "source_file", "changed", "hours")


def sale_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different sale records with one sale id, to be told apart before they are published."""
    latest = R.latest_versions(_sales(spark, data_dir), versions_col=None)
    found = R.id_conflicts(R.derive_ids(latest).select("row_id", "sg_gls_id", "land_parcel_name"))
    return found.select("row_id", "sg_gls_id", "land_parcel_name", "records")


def sale_text_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_profile(_sales(spark, data_dir), "row_id", AUDITED_TEXT)


def sale_text_length_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (column, extreme, record) whose text length is the column's min or max.

    The same audit as the length profile, kept in long form so that any number of
    records at an extreme stays spread over tasks.
    """
    _, findings = text_length_findings(_sales(spark, data_dir), "row_id", AUDITED_TEXT)
    return findings.withColumnRenamed("id", "row_id")
