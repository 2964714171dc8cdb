"""Jobs over the address, point-of-interest and geocoding tables, and publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.functions.text import extract_bracketed, extract_numbers, remove_brackets, strip_whitespace
from landlens.operators import geocode as G
from landlens.operators import names as N
from landlens.operators.distance import distance_pairs, nearest_partner
from landlens.operators.quality import length_filter, text_case_audit
from landlens.operators.records import join_per_key
from landlens.plans.locations import sale_zone_lookup
from landlens.plans.sales import sale_records_load
from landlens.session import fresh_path
from landlens.sinks.publish import filled, gated_publish, parquet_writer
from landlens.sources.tables import read_table

# Schema of the address file as it is stored in CSV form.
ADDRESS_CSV_SCHEMA = ("address_dwid BIGINT, address_text STRING, postal_code STRING, zone STRING, "
                      "region STRING, latitude DOUBLE, longitude DOUBLE")
CSV_WRITE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false"}


# Line breaks and their written forms; the per cent sign comes first, so that it can be undone.
LINE_BREAKS = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D")]


def _replaced(name: str, pairs: list[tuple[str, str]]) -> Column:
    c = F.col(name)
    for a, b in pairs:
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def read_address_csv(spark: SparkSession, path: str) -> DataFrame:
    """Address CSV (with header) read with its declared schema; id renamed to ``poi_b``."""
    df = spark.read.schema(ADDRESS_CSV_SCHEMA).option("header", "true").option("mode", "FAILFAST").csv(path)
    return df.select(F.col("address_dwid").alias("poi_b"), "zone", "region", "latitude", "longitude")


def address_csv_scan(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the address table as CSV with a header, then scan it back for pair joins.

    Line breaks in texts are written as ``%0A`` and ``%0D``, so that every line is one row
    and large files can still be split.
    """
    out = out or fresh_path(spark, "address_csv")
    df = read_table(spark, data_dir, "address_point")
    texts = [c for c, kind in df.dtypes if kind == "string"]
    df.withColumns({c: _replaced(c, LINE_BREAKS) for c in texts}).write.options(**CSV_WRITE_OPTIONS).csv(out)
    back = [(b, a) for a, b in reversed(LINE_BREAKS)]
    return read_address_csv(spark, out).withColumns({c: _replaced(c, back) for c in ("zone", "region")})


def address_reference_load(spark: SparkSession, data_dir: str, out: str | None = None, limit_m: float = 3000.0) -> DataFrame:
    """A clean address reference: one spelling per zone and region, gaps filled from the nearest address.

    Of spellings that differ in case or outer white space only, most addresses' counts, ties to the
    smallest. ``zone_filled`` and ``region_filled`` mark values taken from the nearest address within
    ``limit_m`` that has its own. Written as a table and read back.
    """
    addresses = read_table(spark, data_dir, "address_point")
    cleaned = addresses
    for name in ("zone", "region"):
        own = strip_whitespace(name)
        texts = addresses.select("address_dwid", "latitude", "longitude", F.when(own != "", own).alias("own"),
                                 F.when(own != "", F.lower(own)).alias("folded"))
        usual = (texts.where("own is not null").groupBy("folded", "own").agg(F.count(F.lit(1)).alias("n"))
                      .groupBy("folded").agg(F.min(F.struct(-F.col("n"), "own"))["own"].alias("spelled")))
        known = join_per_key(texts.where("own is not null"), usual, "folded", "address_dwid")
        pairs = distance_pairs(texts.where("own is null"), known, "address_dwid", "address_dwid", limit_m, include_zero=True)
        filled_in = join_per_key(nearest_partner(pairs), known.select(F.col("address_dwid").alias("poi_b"), "spelled"),
                                 "poi_b", "poi_a").select(F.col("poi_a").alias("address_dwid"), "spelled", F.lit(True).alias("filled"))
        values = known.select("address_dwid", "spelled", F.lit(False).alias("filled")).union(filled_in)
        cleaned = cleaned.drop(name).join(values, "address_dwid", "left").withColumnsRenamed(
            {"spelled": name, "filled": f"{name}_filled"})
    out = out or fresh_path(spark, "address_reference")
    flags = [F.coalesce(f"{c}_filled", F.lit(False)).alias(f"{c}_filled") for c in ("zone", "region")]
    cleaned.select(*addresses.columns, *flags).write.parquet(out)
    return spark.read.parquet(out)


def address_case_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "address_point")
    return text_case_audit(df, "address_dwid", ["zone", "region", "address_text"], "lower")


def poi_long_names(spark: SparkSession, data_dir: str, length: int = 25) -> DataFrame:
    return length_filter(read_table(spark, data_dir, "poi_point"), "poi_id", "poi_name", length)


def poi_bracketed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "poi_point").select("poi_id", extract_bracketed("poi_name").alias("groups"))


def poi_without_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "poi_point").select(
        "poi_id", remove_brackets("poi_name").alias("no_brackets"),
        remove_brackets("poi_name", remove_content=True).alias("no_groups"))


def station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.station_line_codes(read_table(spark, data_dir, "poi_point"))


def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.station_line_counts(station_codes(spark, data_dir))


def address_closest_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most similar known address text for each requested address (score >= 0.7)."""
    requests = read_table(spark, data_dir, "geocode_request", ["address"])
    known = read_table(spark, data_dir, "address_point", ["address_text"])
    return N.closest_name(requests, known, "address", "address_text")


def station_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rail-station points matched to the closest canonical station name (score >= 0.7).

    Canonical names are the station names (bracket groups removed) of the points named
    with a line-code group. Every rail-station point's name, with its bracket groups
    (exits, codes) removed, is matched to them; points without a close name are absent.
    """
    canonical = station_codes(spark, data_dir).select(
        remove_brackets("poi_name", remove_content=True).alias("station"))
    stations = (read_table(spark, data_dir, "poi_point", ["poi_id", "poi_name", "poi_type"])
                .where(F.col("poi_type") == "mrt_station")
                .select("poi_id", remove_brackets("poi_name", remove_content=True).alias("station"))
                .where(F.col("station").isNotNull()))
    matches = N.closest_name(stations, canonical, "station", "station")
    return stations.join(matches, "station").select("poi_id", "station", "match", "score")


def request_address_numbers(spark: SparkSession, data_dir: str, keep: str = "1-3") -> DataFrame:
    return read_table(spark, data_dir, "geocode_request").select(
        "request_id", extract_numbers("address", keep=keep).alias("numbers"))


def geocode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.geocode_lookup(read_table(spark, data_dir, "geocode_request"),
                            read_table(spark, data_dir, "gazetteer_hit"))


def geocode_batch(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Geocode every request and write the geocoded table."""
    result = G.geocode_batch(read_table(spark, data_dir, "geocode_request"),
                             read_table(spark, data_dir, "gazetteer_hit"))
    out = out or fresh_path(spark, "geocoded")
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def lookup_tables_publish(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the address, point-of-interest and request tables behind fixed gates; return the manifest."""
    root = root or fresh_path(spark, "published")
    frames = [read_table(spark, data_dir, t) for t in ("address_point", "poi_point", "geocode_request")]
    return gated_publish(spark, frames, ["address_ref", "poi_ref", "geocode_req"], [True, False, True],
                         parquet_writer(root))


def sale_records_publish(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish prepared sale records and their zone table where each has rows, all with a record id."""
    root = root or fresh_path(spark, "published")
    frames = [sale_records_load(spark, data_dir), sale_zone_lookup(spark, data_dir)]
    return gated_publish(spark, frames, ["gls_sale", "gls_sale_zone"],
                         [filled("row_id")] * 2, parquet_writer(root))
