"""Sale-record preparation: latest versions, stable ids, metric imputation, schema
alignment and category regrouping. Everything here is a projection or one aggregation,
so the preparation of a record depends only on that record's own rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landlens.functions.categories import land_use_regroup
from landlens.functions.dates import time_index
from landlens.functions.text import double_text, hash_id, slug_id

SALE_ORDER = ("ingested_at", "source_file", "land_parcel_name")


def version_ranking(cols: Sequence[str], key: str = "row_id", order: Sequence[str] = SALE_ORDER) -> Column:
    """Ordering of the versions of one record: ``order`` first, then every other column
    except the key, so that only identical rows tie (NULLs lowest)."""
    rest = [c for c in cols if c not in order and c != key]
    return F.struct(*[F.col(c) for c in list(order) + rest])


def latest_versions(rows: DataFrame, key: str = "row_id", order: Sequence[str] = SALE_ORDER,
                    versions_col: str | None = "versions") -> DataFrame:
    """One row per ``key``: the version greatest by ``order`` (NULLs lowest).

    Exact repeated rows count once. The remaining columns break any tie that is left,
    so the result never depends on row order. ``versions_col`` counts the distinct rows
    delivered for the key: repeats are then removed first with a shuffle on the whole
    row, which spreads a key with many versions over many tasks. Without that count no
    such shuffle is needed, since repeats do not change a maximum. The per-key reduction
    is combined map-side.
    """
    cols = rows.columns
    aggs = [F.max_by(F.struct(*[F.col(c) for c in cols]), version_ranking(cols, key, order)).alias("w")]
    if versions_col:
        aggs.append(F.count(F.lit(1)).alias(versions_col))
    out = (rows.dropDuplicates() if versions_col else rows).groupBy(key).agg(*aggs)
    return out.select(*[F.col(f"w.{c}").alias(c) for c in cols],
                      *([versions_col] if versions_col else []))


def merge_versions(new_rows: DataFrame, previous: DataFrame | None, key: str = "row_id",
                   order: Sequence[str] = SALE_ORDER, versions_col: str = "versions") -> DataFrame:
    """Current rows of the keys touched by ``new_rows``, merged with ``previous``.

    ``new_rows`` are distinct rows not delivered before; ``previous`` is the current
    table (the input's columns plus ``versions_col``) or None. For each touched key the
    greater of the stored winner and the best new row wins, and the version count grows
    by the number of new rows.
    """
    cols = new_rows.columns
    fresh = latest_versions(new_rows, key, order, versions_col)
    if previous is None:
        return fresh
    old = previous.select(*[F.col(c).alias(f"__old_{c}") for c in [*cols, versions_col]])
    joined = fresh.join(old, fresh[key] == old[f"__old_{key}"], "left")
    new_rank = version_ranking(cols, key, order)
    old_rank = F.struct(*[F.col(f"__old_{c}") for c in [*order, *[c for c in cols if c not in order and c != key]]])
    keep_old = F.col(f"__old_{key}").isNotNull() & (old_rank > new_rank)
    picked = [F.when(keep_old, F.col(f"__old_{c}")).otherwise(F.col(c)).alias(c) for c in cols]
    count = (F.col(versions_col) + F.coalesce(F.col(f"__old_{versions_col}"), F.lit(0))).alias(versions_col)
    return joined.select(*picked, count)


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, row_id: str, parts: int = 32,
                 how: str = "inner") -> DataFrame:
    """``rows`` joined with ``per_key``, which has one row for each value of ``key``.

    Each key's rows are spread over ``parts`` tasks by ``row_id``, so that a value that a
    large share of all rows have is not joined in one task.
    """
    part = F.pmod(F.xxhash64(row_id), F.lit(parts)).cast("int")
    copies = per_key.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("__part", part).join(copies, [key, "__part"], how).drop("__part")


def version_changes(rows: DataFrame, key: str = "row_id", time: str = "ingested_at",
                    ignored: Sequence[str] = ("source_file",)) -> DataFrame:
    """Every version of a record but its first, with what changed since the version before.

    Versions are the rows of a ``key`` with distinct ``time``. ``changed`` names the columns
    that differ, in table order (NULLs are equal, NaNs too), and ``hours`` is the time between
    the two. Versions are compared within each day, and a day's first with the last one of an
    earlier day, so a record with very many versions is spread over tasks by day.
    """
    compared = [c for c in rows.columns if c not in (key, time, *ignored)]
    whole = F.struct(time, *compared)
    versions = rows.dropDuplicates([key, time]).withColumn("__day", F.to_date(time))
    last = versions.groupBy(key, "__day").agg(F.max_by(whole, time).alias("last"))
    earlier = last.select(key, "__day", F.lag("last").over(Window.partitionBy(key).orderBy("__day")).alias("earlier"))
    same_day = F.lag(whole).over(Window.partitionBy(key, "__day").orderBy(time))
    found = (versions.withColumn("before", same_day).join(earlier, [key, "__day"])
                     .withColumn("before", F.coalesce("before", "earlier")).where("before is not null"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c))
                                        for c in compared]))
    hours = (F.col(time) - F.col(f"before.{time}")).cast("interval second").cast("decimal(20,6)").cast("double") / 3600
    return found.select(key, time, *ignored, changed.alias("changed"), hours.alias("hours"))


def id_conflicts(records: DataFrame, id_col: str = "sg_gls_id", key: str = "row_id") -> DataFrame:
    """Records whose ``id_col`` other records have too, with the number of ``records`` that share it.

    ``records`` has one row per ``key``. NULL ids are in no conflict.
    """
    shared = records.groupBy(id_col).agg(F.count(F.lit(1)).alias("records")).where("records > 1")
    return join_per_key(records, shared, id_col, key)


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def _present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _ensure(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def parcel_id_col(df: DataFrame) -> Column:
    """Land-parcel id: hash of name + latitude + longitude text, or the name's slug.

    The hash is used only when the name and both coordinates are present (not NULL,
    not NaN); coordinates are written as their shortest round-trip decimal text.
    """
    name = _ensure(df, "land_parcel_name", "string")
    lat = _ensure(df, "latitude", "double").cast("double")
    lon = _ensure(df, "longitude", "double").cast("double")
    complete = name.isNotNull() & _present(lat) & _present(lon)
    return F.when(complete, hash_id(F.concat(name, double_text(lat), double_text(lon)))).otherwise(slug_id(name))


def _parcel_is_hash(df: DataFrame) -> Column:
    name = _ensure(df, "land_parcel_name", "string")
    lat = _ensure(df, "latitude", "double").cast("double")
    lon = _ensure(df, "longitude", "double").cast("double")
    return name.isNotNull() & _present(lat) & _present(lon)


def award_month_col(df: DataFrame, date_format: str = "%d/%m/%Y") -> Column:
    """Award month ``yyyyMM`` from ``date_award`` when present, else ``award_month_index``."""
    if "date_award" in df.columns:
        return time_index(F.col("date_award"), date_format, "M")
    return _ensure(df, "award_month_index", "int").cast("int")


def derive_ids(df: DataFrame, keep_month: bool = False) -> DataFrame:
    """Add ``land_parcel_id`` and ``sg_gls_id`` in front of the input columns.

    The sale id hashes the parcel id and the award month when the parcel id is a hash
    and both the month and the site area are present; otherwise it is the name's slug.
    Existing id columns are overwritten in place. The derived month is kept only with
    ``keep_month`` or when it was already an input column.
    """
    month = award_month_col(df)
    area = _ensure(df, "site_area_sqm", "double").cast("double")
    name = _ensure(df, "land_parcel_name", "string")
    with_month = df.withColumn("__month", month).withColumn("land_parcel_id", parcel_id_col(df))
    complete = _parcel_is_hash(df) & F.col("__month").isNotNull() & _present(area)
    sale = F.when(complete, hash_id(F.concat(F.col("land_parcel_id"), F.col("__month").cast("string")))) \
        .otherwise(slug_id(name))
    out = with_month.withColumn("sg_gls_id", sale)
    if "award_month_index" in df.columns or keep_month:
        out = out.withColumn("award_month_index", F.col("__month"))
    front = [c for c in ("land_parcel_id", "sg_gls_id") if c not in df.columns]
    order = front[::-1] + list(df.columns)
    if keep_month and "award_month_index" not in df.columns:
        order.append("award_month_index")
    return out.select(*order)


def balance_metrics(df: DataFrame, area: str = "site_area_sqm", gpr: str = "gpr", gfa: str = "gfa_sqm",
                    legacy_area: bool = False) -> DataFrame:
    """Fill missing (NULL, NaN or zero) floor area, plot ratio and site area, in that order.

    GFA = area x GPR, then GPR = GFA / area, then area = GFA / GPR, each step seeing the
    earlier fills. A missing operand or a zero divisor gives NULL. ``legacy_area``
    fills the area as GFA x GPR instead.
    """
    a0, r0, g0 = (_nan_to_null(F.col(c).cast("double")) for c in (area, gpr, gfa))

    def missing(c: Column) -> Column:
        return c.isNull() | (c == 0)

    g1 = F.when(missing(g0), a0 * r0).otherwise(g0)
    out = df.withColumn(gfa, g1)
    g1 = F.col(gfa)
    r1 = F.when(missing(r0), F.try_divide(g1, a0)).otherwise(r0)
    out = out.withColumn(gpr, r1)
    r1 = F.col(gpr)
    a1 = F.when(missing(a0), (g1 * r1) if legacy_area else F.try_divide(g1, r1)).otherwise(a0)
    return out.withColumn(area, a1)


def master_schema(master_columns: DataFrame) -> T.StructType:
    """Target schema from a (column_pos, column_name, data_type) table.

    The table describes columns, not data, so it is small by nature; it is read to the
    driver once.
    """
    rows = sorted(master_columns.select("column_pos", "column_name", "data_type").collect(),
                  key=lambda r: r["column_pos"])
    return T.StructType([T.StructField(r["column_name"], T._parse_datatype_string(r["data_type"]))
                         for r in rows])


def align_columns(df: DataFrame, schema: T.StructType, fill_value=None, cast: bool = False) -> DataFrame:
    """Take the master's columns in its order; add missing ones filled with ``fill_value``.

    Names match exactly. Existing columns keep their values and, unless ``cast``, their
    types; extra columns are dropped.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            cols.append(c.cast(field.dataType).alias(field.name) if cast else c)
        else:
            cols.append(F.lit(fill_value).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def rename_columns(df: DataFrame, old: Sequence[str], new: Sequence[str]) -> DataFrame:
    """Rename by pairing ``old`` and ``new`` by position, stopping at the shorter list.

    All renames apply together, so swaps work; order, types and rows are unchanged.
    """
    mapping = dict(zip(old, new))
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def preprocess_sales(df: DataFrame, schema: T.StructType, fill_value=None, legacy_area: bool = False,
                     cast: bool = False) -> DataFrame:
    """Ids, then metric imputation, then the master schema, then the land-use group.

    Ids come before imputation, so a record whose site area is missing gets a slug
    sale id even when the area can be imputed. One output row per input row, with no
    shuffle.
    """
    out = derive_ids(df)
    out = balance_metrics(out, legacy_area=legacy_area)
    out = align_columns(out, schema, fill_value, cast=cast)
    if "land_use_type" in out.columns:
        out = out.withColumn("land_use_type", land_use_regroup(F.col("land_use_type")))
    return out
