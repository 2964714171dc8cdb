"""Export extracted tables, one output per table, in csv, json, html or markdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.operators.tables import TABLE_KEYS
from landlens.session import path_exists
from landlens.sinks.groups import write_groups
from landlens.sinks.markup import write_markup

FORMATS = ("csv", "json", "html", "markdown")


def _csv_field(c: Column) -> Column:
    v = F.coalesce(c, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.rlike('[",\r\n]'), quoted).otherwise(v)


def csv_line(cells) -> Column:
    """One CSV line for a row of cells: NULL as an empty field, quoted where needed."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    line = F.array_join(F.transform(cells, _csv_field), ",")
    # A lone empty field is quoted so the line is not read as a blank line.
    return F.when((F.size(cells) == 1) & (line == ""), F.lit('""')).otherwise(line)


def export_tables(rows: DataFrame, path: str, fmt: str = "csv", keys=TABLE_KEYS,
                  order: str = "row_no", cells: str = "cells") -> DataFrame:
    """Write each table under ``path/doc_id=../page_no=../table_no=..`` as one file.

    Lines follow ``order``. The format name is case-insensitive; html and markdown are written by
    :func:`landlens.sinks.markup.write_markup`. Returns one row per table with ``row_count`` and
    ``max_cells``. Each table is written by one task, so its lines stay in order; tables are spread
    over tasks by their key.
    """
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported export format {fmt!r}; use one of {FORMATS}")
    keys = list(keys)
    if fmt in ("html", "markdown"):
        write_markup(rows, path, fmt, keys, order, cells)
    else:
        if path_exists(rows.sparkSession, path):
            raise ValueError(f"{path} exists already")
        line = F.to_json(F.struct(order, cells)) if fmt == "json" else csv_line(cells)
        laid = rows.select(*keys, order, F.concat(line, F.lit("\n")).cast("binary").alias("value"))
        write_groups(laid.repartition(*keys).sortWithinPartitions(*keys, order).drop(order), path, keys)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"),
                                   F.max(F.size(cells)).cast("int").alias("max_cells"))
