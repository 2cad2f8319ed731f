"""Connected components of an undirected graph given as an edge DataFrame.

Minimum-label propagation with pointer jumping: every node starts labelled with its
own id; each round a node takes the smallest label among itself and its neighbours,
then jumps to its label's label. Labels only decrease and always name a node of the
same component, so at the fixed point every node carries its component's smallest id.
Pointer jumping collapses long chains in a logarithmic number of rounds. Each round is
checkpointed to the shared checkpoint folder; the loop ends when a round changes no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from capstan.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame, id_col: str = "id",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """Returns ``(id_col, component, component_size)`` for every node.

    ``component`` is the smallest id of the node's connected group. Edges whose ends
    are not both nodes should be removed by the caller.
    """
    both = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
            .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
            .filter(F.col("a") != F.col("b")).distinct())
    both = materialize(both, "edges")
    labels = nodes.select(F.col(id_col).alias("v")).distinct().withColumn("label", F.col("v"))
    labels = materialize(labels, "labels")
    while True:
        offers = (both.join(labels.withColumnRenamed("v", "a"), "a")
                  .groupBy(F.col("b").alias("v")).agg(F.min("label").alias("offer")))
        step = (labels.join(offers, "v", "left")
                .select("v", "label",
                        F.least(F.col("label"), F.coalesce("offer", "label")).alias("l1")))
        target = step.select(F.col("v").alias("t"), F.col("l1").alias("l2"))
        jumped = (step.join(target, step["l1"] == target["t"], "left")
                  .select("v", F.least(F.col("l1"), F.coalesce("l2", "l1")).alias("new"),
                          "label"))
        progress = Observation()
        nxt = jumped.select("v", F.col("new").alias("label"),
                            (F.col("new") != F.col("label")).alias("changed"))
        nxt = materialize(nxt.observe(progress, F.count(F.when(F.col("changed"), 1))
                                      .alias("changed")), "labels")
        labels = nxt.select("v", "label")
        if progress.get["changed"] == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("v").alias(id_col), F.col("label").alias("component"),
                    "component_size"))
