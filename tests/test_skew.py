"""A key holding a third of the rows: results stay exact and the join is split."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from capstan.operators.versions import latest_rows

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "16",
}


@contextlib.contextmanager
def session_conf(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_key_latest_rows(spark):
    # 60,000 rows over 2,000 ordinary keys plus 30,000 rows of one hot key, whose
    # older versions carry long distinct texts and whose top version is repeated.
    normal = spark.range(60000).select((F.col("id") % 2000).alias("k"),
                                       (F.col("id") % 3).alias("c"),
                                       F.sha2(F.col("id").cast("string"), 256).alias("t"))
    hot = spark.range(30000).select(
        F.lit(-1).cast("bigint").alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(9)).otherwise(F.lit(1)).cast("bigint").alias("c"),
        F.when(F.col("id") % 3 == 0, F.lit("top"))
        .otherwise(F.sha2(F.col("id").cast("string"), 512)).alias("t"))
    rows = normal.unionByName(hot).repartition(16).cache()
    with session_conf(spark, SKEW_CONF):
        result = latest_rows(rows, ["k"], "c").distinct()
        got = result.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            result.explain(mode="formatted")
        plan = out.getvalue()
    per_key = {}
    for r in got:
        per_key.setdefault(r.k, set()).add((r.c, r.t))
    assert per_key[-1] == {(9, "top")}
    assert len(per_key) == 2001
    assert all(c == 2 for k, vals in per_key.items() if k != -1 for c, _ in vals)
    assert "skew=true" in plan
    rows.unpersist()
