"""Jobs over tender documents: pages, header fields and the tables in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.functions.dates import parse_date
from landlens.functions.text import extract_numbers, split_gfa_gpr
from landlens.operators import schedule as SC
from landlens.operators import tables as TB
from landlens.operators import tender as TD
from landlens.operators.matching import name_key, nearest_launch
from landlens.operators.numbering import deal_groups
from landlens.operators.records import SALE_ORDER, latest_versions, master_schema
from landlens.session import fresh_path
from landlens.sinks.export import export_tables as export
from landlens.sinks.groups import read_groups, write_groups
from landlens.sinks.markup import read_markup, write_markup
from landlens.sources.tables import read_table, schema_of
from landlens.streaming.jobs import stream_source, tender_summary_upsert

ROW_KEYS = ["doc_id", "page_no", "table_no", "row_no"]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tender_page")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tender_row", ROW_KEYS + ["cells"])


def _distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (doc_id, page_no, text) rows, spread over the session's partition count.

    Removing repeats needs a shuffle anyway; making it an explicit one by page keeps the
    regular-expression work that follows on as many tasks as the session allows, where
    adaptive coalescing would otherwise merge the (small) deduplicated pages into a few.
    """
    pages = _pages(spark, data_dir).select("doc_id", "page_no", "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(parts, "doc_id", "page_no").distinct()


def page_scan(spark: SparkSession, data_dir: str, spec: str = "2-end") -> DataFrame:
    """Distinct pages selected by a page spec (default: page 2 to the end)."""
    return TD.select_pages(_pages(spark, data_dir), spec)


def page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the ruled tables in every distinct page."""
    return TB.extract_tables(_distinct_pages(spark, data_dir))


def table_export(spark: SparkSession, data_dir: str, out: str | None = None, fmt: str = "csv") -> DataFrame:
    """Every extracted table written as its own CSV output; returns what was written."""
    out = out or fresh_path(spark, "tender_tables_export")
    return export(_rows(spark, data_dir), out, fmt)


def page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header fields of every distinct page."""
    return TD.tender_summary(_distinct_pages(spark, data_dir))


def tender_summary_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One summary row per document from its page 1, written as a table and read back."""
    firsts = TD.first_page_text(_pages(spark, data_dir))
    out = out or fresh_path(spark, "tender_summary")
    TD.tender_summary(firsts, keys=("doc_id",)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ambiguous_summaries(summary: DataFrame) -> DataFrame:
    """Documents whose header had a field matched more than once."""
    return summary.where(F.size("ambiguous_fields") > 0).select("doc_id", "ambiguous_fields")


def tender_ambiguous_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose page-1 header matched a field more than once, with those fields.

    These are the summaries a person should check: the first match was used, but a
    later one may be the intended value.
    """
    firsts = TD.first_page_text(_pages(spark, data_dir))
    return ambiguous_summaries(TD.tender_summary(firsts, keys=("doc_id",)))


def tender_summary_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Document summaries kept current while tender pages arrive as a stream."""
    root = root or fresh_path(spark, "tender_summary_stream")
    source = stream_source(spark, f"{data_dir.rstrip('/')}/tender_page.parquet", schema_of("tender_page"))
    return tender_summary_upsert(spark, source, root, f"{root}/_checkpoint").read()


def row_split_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).select(*ROW_KEYS, TB.split_row_score("cells").alias("potential_split_row"))


def split_rows_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.merge_split_rows(_rows(spark, data_dir), 0.7, drop=False).select(*ROW_KEYS, "cells")


def split_rows_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.merge_split_rows(_rows(spark, data_dir), 0.7, drop=True).select(*ROW_KEYS, "cells")


def row_pair_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.merge_row_pair(_rows(spark, data_dir), 1, 2, drop=True).select(*ROW_KEYS, "cells")


def tables_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.combine_tables(_rows(spark, data_dir))


def tender_tables_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Repair split rows, stack each document's tables and write them partitioned by document."""
    rows, large = deal_groups(_rows(spark, data_dir), "doc_id")
    combined = TB.combine_tables(TB.merge_split_rows(rows, 0.7, drop=True), keep_source=True, whole=True)
    if large is not None:
        # Rebalancing on the document gives each document's folder few files, while adaptive
        # execution still splits a document too large for one task.
        combined = combined.union(TB.combine_tables(TB.merge_split_rows(large, 0.7, drop=True), keep_source=True)
                                    .hint("rebalance", "doc_id"))
    out = out or fresh_path(spark, "tender_tables")
    # What is at ``out`` is replaced, by an empty table first.
    combined.limit(0).write.mode("overwrite").partitionBy("doc_id").parquet(out)
    write_groups(combined.sortWithinPartitions("doc_id", "row_no"), out, ["doc_id"])
    columns = ", ".join(f"{c} {kind}" for c, kind in combined.drop("doc_id").dtypes)
    return read_groups(spark, out, columns).select(
        "doc_id", "row_no", "cells", "source_page_no", "source_table_no", "source_row_no")


def tender_schedule_load(spark: SparkSession, data_dir: str, out: str | None = None,
                         aside: str | None = None) -> DataFrame:
    """Schedule items of all extracted tables, typed and written as one table.

    Rows of tables whose header names no known column are written to ``aside`` as they are.
    """
    rows = _rows(spark, data_dir)
    titled = SC.with_header(rows)
    titled.where("not known").select(rows.columns).write.parquet(aside or fresh_path(spark, "tables_set_aside"))
    out = out or fresh_path(spark, "tender_schedule")
    SC.schedule_items(titled).write.parquet(out)
    return spark.read.parquet(out)


def tender_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sale record in the master schema for every tender page that describes a parcel."""
    schema = master_schema(read_table(spark, data_dir, "master_column"))
    return SC.tender_sale_records(_distinct_pages(spark, data_dir), schema)


def tender_sale_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale record that each tendered parcel became, by parcel name and launch date."""
    parcels = TD.tender_summary(_distinct_pages(spark, data_dir)).where("parcel_name is not null").select(
        "doc_id", "page_no", F.col("parcel_name").alias("land_parcel_name"), name_key("parcel_name").alias("name_key"),
        F.unix_date("launch_date").alias("launched"))
    # The ranking of versions has these columns first, so they decide the latest name and launch date.
    ranked = ["row_id", *SALE_ORDER, "latitude", "longitude", "date_award", "launch_date_index"]
    latest = latest_versions(read_table(spark, data_dir, "land_sale").select(ranked), versions_col=None)
    sales = latest.select("row_id", name_key("land_parcel_name").alias("name_key"), F.unix_date(
        parse_date(F.col("launch_date_index").cast("string"), "%Y%m%d")).alias("launched"))
    return nearest_launch(parcels, sales).select("doc_id", "page_no", "land_parcel_name", "row_id", "launch_gap_days", "candidates")


def tables_as_markup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every extracted table written as Markdown and as HTML, and the cells read back from each."""
    out = out or fresh_path(spark, "tender_tables_markup")
    found = []
    for fmt in ("markdown", "html"):
        write_markup(_rows(spark, data_dir), f"{out}/{fmt}", fmt)
        found.append(read_markup(spark, f"{out}/{fmt}", fmt).select(
            F.lit(fmt).alias("format"), F.col("doc_id").cast("bigint"), "page_no", "table_no", "row_pos", "cells"))
    return found[0].union(found[1])


def _cells_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).select(*ROW_KEYS, F.posexplode("cells").alias("pos", "cell")) \
        .withColumn("cell_no", (F.col("pos") + 1).cast("int"))


def cell_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers in every table cell (decimals on)."""
    return _cells_long(spark, data_dir).select(*ROW_KEYS, "cell_no",
                                               extract_numbers("cell", decimal=True).alias("numbers"))


def cell_numbers_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of every cell with ',' ignored, and all digit runs joined into one."""
    return _cells_long(spark, data_dir).select(
        *ROW_KEYS, "cell_no", extract_numbers("cell", decimal=True, ignore_sep=",").alias("numbers"),
        extract_numbers("cell", ignore_sep="any").alias("joined"))


def fifth_cell_gfa_gpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor area or plot ratio from the fifth cell of rows with at least five cells."""
    rows = _rows(spark, data_dir).where(F.size("cells") >= 5)
    nums = extract_numbers(F.get(F.col("cells"), 4), decimal=True, ignore_sep=",")
    return rows.select(*ROW_KEYS, split_gfa_gpr(nums).alias("s")).select(*ROW_KEYS, "s.gfa_sqm", "s.gpr")
