"""Versioned records: open-ended validity, latest change counter, deletion flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.functions.expressions import is_blank


def current_records(df: DataFrame, valid_to: str, open_end: str = "99991231") -> DataFrame:
    """Rows whose validity ends at the open end date, compared exactly as text."""
    return df.filter(F.col(valid_to) == open_end)


def latest_rows(df: DataFrame, keys: Sequence[str], counter: Column | str) -> DataFrame:
    """Keep every row tied at the greatest ``counter`` of its key; NULL counters never win.

    The greatest counter per key is a partially aggregated ``max`` (one small row per
    key and partition crosses the network), and rows are kept with a semi join on
    (key, counter). Nothing gathers a key's rows in one task: when one key holds a
    large share of the rows, or many tied copies, adaptive execution splits that
    partition of the semi join. It does so only where no later step relies on the join's
    partitioning. The counter is therefore joined inside a struct, which no later step can
    refer to.
    """
    c = F.col(counter) if isinstance(counter, str) else counter
    rows = df.withColumn("__counter", F.struct(c.alias("c"))).filter(c.isNotNull())
    tops = rows.groupBy(*keys).agg(F.max("__counter").alias("__counter"))
    return rows.join(tops, [*keys, "__counter"], "left_semi").drop("__counter")


def live_records(df: DataFrame, keys: Sequence[str], counter: Column | str,
                 deletion_flag: str) -> DataFrame:
    """Latest rows per key, then only those whose deletion flag is blank.

    The order matters: a deletion at the latest counter hides the key even when an
    older record is live; a NULL flag counts as deleted.
    """
    return latest_rows(df, keys, counter).filter(is_blank(deletion_flag))
