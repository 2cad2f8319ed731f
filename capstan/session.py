"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for every job in the library: adaptive execution re-plans joins
# from measured sizes (a side is broadcast only when its runtime size is under the
# threshold) and splits skewed shuffle partitions. Many joins here feed a
# de-duplication or aggregate on a superset of the join keys; adaptive execution only
# splits a skewed partition of such a join when it may add the shuffle that the split
# then requires, hence forceOptimizeSkewedJoin.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs checkpoint every round; let Spark remove checkpoint files once
    # nothing references them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "capstan",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the SparkContext.

    The folder comes from ``spark.checkpoint.dir``, which a cluster sets to a shared,
    reliable location. Only a local session without that setting gets a fresh scratch
    folder of its own; on a cluster the setting is required, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="capstan-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The configured shared checkpoint folder itself (SparkContext adds a random
    subfolder to it); streaming queries keep their progress under it."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return os.path.dirname(checkpoint_dir(spark).rstrip("/"))


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Run ``df`` once and cut its lineage with a reliable checkpoint.

    The rows land in the shared checkpoint folder (``spark.checkpoint.dir``), which
    survives the loss of an executor, and the returned DataFrame reads them back.
    Iterative jobs call this once per round so that plans stay one round deep.
    ``label`` names the stage in error messages only.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
