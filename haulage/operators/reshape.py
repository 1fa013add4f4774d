"""Reshaping: month cross-tabs and display widths."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interleaved_pivot(df: DataFrame, index: Sequence[str], column: str, values: Sequence[str],
                      measures: dict[str, Callable[[str], Column]], fill=None) -> DataFrame:
    """Cross-tab ``measures`` over the pivot ``values`` of ``column``.

    Output columns are the index keys, then ``<measure>_<value>`` value by
    value (all measures of the first value, then of the second, ...). With
    an explicit value list Spark skips the extra job that discovers them.
    Gaps are filled with ``fill`` when given.
    """
    aggs = [fn(m).alias(m) for m, fn in measures.items()]
    wide = df.groupBy(*index).pivot(column, list(values)).agg(*aggs)
    cols = [F.col(k) for k in index]
    for v in values:
        for m in measures:
            spark_name = f"{v}_{m}" if len(measures) > 1 else v
            c = F.col(f"`{spark_name}`")
            if fill is not None:
                c = F.coalesce(c, F.lit(fill))
            cols.append(c.alias(f"{m}_{v}"))
    return wide.select(*cols)


def column_widths(df: DataFrame, padding: int = 2) -> DataFrame:
    """Display width of every column: the longest of its name and its
    values (as text, counted in characters) plus ``padding``.

    One aggregate over the table, then an unpivot to one row per column.
    """
    names = df.columns
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, width int")
    lengths = df.agg(*[
        F.max(F.length(F.col(f"`{n}`").cast("string"))).alias(f"c{i}") for i, n in enumerate(names)
    ])
    stacked = lengths.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").alias("longest"))
        for i, n in enumerate(names)
    ])).alias("s"))
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        (F.greatest(F.length(F.col("s.column_name")), F.coalesce(F.col("s.longest"), F.lit(0)))
         + F.lit(padding)).cast("int").alias("width"),
    )
