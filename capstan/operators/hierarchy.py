"""Parent-child hierarchies: walking a forest from its roots and flattening the paths.

The walk uses path doubling, so a forest of depth ``d`` needs about ``log2(d) + 1``
rounds, each one join keyed by ancestor id. The rows produced in a round are
checkpointed to the shared checkpoint folder, so lineage stays one round deep and a
lost executor recomputes at most one round. When one ancestor has a large share of the
descendants, adaptive execution splits that skewed join partition.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from capstan.session import materialize

ROOT = "root"
DEPTH = "depth"
PATH = "path"
LINEAGE = "lineage"


class HierarchyTooDeep(RuntimeError):
    """Raised when a walk goes past its depth limit (for example, through a cycle)."""


def walk_forest(nodes: DataFrame, id_col: str, parent_col: str,
                label_col: str | None = None, roots: Column | None = None,
                max_depth: int | None = None, sep: str = "/") -> DataFrame:
    """One row per root-to-node path reachable from a root.

    ``roots`` selects the starting nodes (default: NULL parent); roots are not extended
    upward. A child is any node whose parent equals a node's id. Each row carries the
    root id (``root``), the depth (1 at the root), the path (``sep`` followed by the
    labels from root to node joined by ``sep``, a NULL label giving an empty element)
    and the ids from root to node (``lineage``). Nodes under a missing parent, or on or
    below a cycle that no root reaches, are absent. Raises :class:`HierarchyTooDeep`
    when a path is deeper than ``max_depth``.

    The walk uses path doubling: every unresolved row points at an ancestor and holds
    the path segment below it. Each round joins those rows with their ancestor's row,
    which either resolves them (the ancestor's path reaches a root) or doubles their
    segment. A forest of depth ``d`` takes about ``log2(d) + 1`` rounds. Rows whose
    segment repeats an id are on a cycle and are dropped; rows whose ancestor is not a
    node drop out of the join. Every round is checkpointed to the shared checkpoint
    folder (:func:`capstan.session.materialize`), so lineage stays one round deep.
    """
    label = F.col(label_col) if label_col else F.col(id_col).cast("string")
    start = F.coalesce(roots if roots is not None else F.col(parent_col).isNull(),
                       F.lit(False))
    extra = [label_col] if label_col else []
    state = (nodes.select(F.col(id_col), F.col(parent_col), *extra,
                          F.coalesce(label.cast("string"), F.lit("")).alias("__label"),
                          start.alias("__done"))
             .filter(F.col("__done") | F.col(parent_col).isNotNull())
             .select(id_col, parent_col, *extra, "__done",
                     F.when(~F.col("__done"), F.col(parent_col)).alias("__anc"),
                     F.when(F.col("__done"), F.col(id_col)).alias(ROOT),
                     F.lit(1).alias(DEPTH),
                     F.concat(F.lit(sep), F.col("__label")).alias(PATH),
                     F.array(F.col(id_col)).alias(LINEAGE)))
    resolved: list[DataFrame] = []
    while True:
        # The round's counters are collected while the checkpoint runs, not by a
        # second pass over the data.
        progress = Observation()
        state = materialize(state.observe(
            progress, F.count(F.when(~F.col("__done"), 1)).alias("pending"),
            F.max(F.when(F.col("__done"), F.col(DEPTH))).alias("deepest")), "walk")
        summary = progress.get
        if max_depth is not None and (summary["deepest"] or 0) > max_depth:
            raise HierarchyTooDeep(f"hierarchy walk exceeds {max_depth} levels")
        # Rows resolved in this round are kept as they are; only pending rows move on,
        # so no round rewrites the rows finished before it.
        resolved.append(state.filter(F.col("__done")))
        if summary["pending"] == 0:
            break
        pending = state.filter(~F.col("__done"))
        known = pending
        for part in resolved:
            known = known.unionByName(part)
        above = known.select(F.col(id_col).alias("__at"), F.col("__done").alias("__up_done"),
                             F.col("__anc").alias("__up_anc"), F.col(ROOT).alias("__up_root"),
                             F.col(DEPTH).alias("__up_depth"), F.col(PATH).alias("__up_path"),
                             F.col(LINEAGE).alias("__up_lineage"))
        lineage = F.concat(F.col("__up_lineage"), F.col(LINEAGE))
        state = (pending.join(above, pending["__anc"] == above["__at"])
                 .select(id_col, parent_col, *extra,
                         F.col("__up_done").alias("__done"),
                         F.col("__up_anc").alias("__anc"),
                         F.col("__up_root").alias(ROOT),
                         (F.col("__up_depth") + F.col(DEPTH)).alias(DEPTH),
                         F.concat(F.col("__up_path"), F.col(PATH)).alias(PATH),
                         lineage.alias(LINEAGE))
                 .filter(F.col("__done")
                         | (F.size(F.array_distinct(LINEAGE)) == F.size(LINEAGE))))
    out = resolved[0]
    for part in resolved[1:]:
        out = out.unionByName(part)
    return out.drop("__done", "__anc")


def path_parts(path: Column | str, sep: str = "/") -> Column:
    """Path elements after the leading separator (so ``'/a/b'`` -> ``['a', 'b']``)."""
    p = F.col(path) if isinstance(path, str) else path
    parts = F.split(p, re.escape(sep), -1)
    return F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))


def level_columns(df: DataFrame, path: str = PATH, n: int = 16, sep: str = "/",
                  prefix: str = "level") -> DataFrame:
    """Spread a path over ``level1..n``, root first, NULL past the path's end.

    Pure projection (``get`` on the split path): no explode, no pivot, no shuffle.
    Elements past ``n`` are dropped but the row stays.
    """
    parts = F.split(F.col(path), re.escape(sep), -1)
    return df.select("*", *[F.get(parts, i).alias(f"{prefix}{i}") for i in range(1, n + 1)])


def path_elements(df: DataFrame, key: str, path: str = PATH, sep: str = "/") -> DataFrame:
    """One row per path element with its 1-based position from the root."""
    return (df.select(key, F.posexplode(path_parts(path, sep)).alias("pos", "element"))
            .select(key, (F.col("pos") + 1).cast("int").alias("position"), "element"))


def tree_sizes(paths: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Per root: reachable nodes, largest depth and leaves (nodes that parent no node)."""
    parents = paths.select(F.col(parent_col).alias("__p")).where(F.col("__p").isNotNull()).distinct()
    return (paths.join(parents, paths[id_col] == parents["__p"], "left")
            .groupBy(ROOT)
            .agg(F.count(F.lit(1)).alias("n_nodes"),
                 F.max(DEPTH).cast("int").alias("max_depth"),
                 F.count(F.when(F.col("__p").isNull(), 1)).alias("n_leaves")))


def descendant_counts(paths: DataFrame, id_col: str) -> DataFrame:
    """Descendants (self excluded) and subtree height of every node of a walk.

    Every node holds the totals of the levels right below it, at first of none. Each round adds
    those that the nodes at the end of this reach hold, and so doubles it. A forest of depth
    ``d`` takes ``log2(d)`` rounds with one row for each node, also where it is one deep chain;
    totals are combined map-side before the shuffle, whatever share of the nodes one root has.
    """
    deepest, reach = paths.agg(F.max(DEPTH)).first()[0] or 0, 1
    totals = paths.select(id_col, LINEAGE, F.lit(0).cast("bigint").alias("n_descendants"),
                          F.lit(0).alias("height"))
    while reach < deepest:
        below = (totals.filter(F.size(LINEAGE) > reach)
                 .groupBy(F.get(LINEAGE, F.size(LINEAGE) - 1 - reach).alias("__at"))
                 .agg(F.sum(F.col("n_descendants") + 1).alias("__n"),
                      (F.max("height") + reach).alias("__height")))
        totals = materialize(totals.join(below, totals[id_col] == below["__at"], "left").select(
            id_col, LINEAGE, (F.col("n_descendants") + F.coalesce("__n", F.lit(0))).alias("n_descendants"),
            F.greatest("height", F.coalesce("__height", F.lit(0))).alias("height")), "descendants")
        reach *= 2
    return totals.drop(LINEAGE)


def walk_again(stored: DataFrame, nodes: DataFrame, changed: DataFrame, id_col: str,
               parent_col: str, label_col: str, sep: str = "/") -> tuple[DataFrame, DataFrame]:
    """Walk only what changes to a forest can have moved.

    ``stored`` is the walk (:func:`walk_forest`) of the forest before, ``nodes`` the forest now and
    ``changed`` the ids of nodes that are new, gone, moved or labelled anew. Returns the rows of
    the nodes that were walked again and all their ids; other nodes keep their stored rows. These
    are the changed nodes, what was stored below them, and what no root reached before. They are
    walked from the stored nodes above them, whose paths are continued.
    """
    ids = changed.select(id_col).distinct()
    lineages = stored.select(id_col, F.explode(LINEAGE).alias("__at"))
    below = lineages.join(ids.toDF("__at"), "__at", "left_semi").select(id_col)
    lost = nodes.select(id_col).join(stored.select(id_col), id_col, "left_anti")
    again = materialize(below.union(ids).union(lost).distinct(), "nodes to walk again")

    part = nodes.join(again, id_col, "left_semi").select(id_col, parent_col, label_col)
    still = stored.join(again, id_col, "left_anti").select(
        F.col(id_col).alias("__from"), F.col(ROOT).alias("__root"), F.col(DEPTH).alias("__depth"),
        F.col(PATH).alias("__path"), F.col(LINEAGE).alias("__lineage"))
    above = still.join(part, still["__from"] == part[parent_col], "left_semi")
    starts = above.select(F.col("__from").alias(id_col)).distinct().select(
        id_col, F.lit(None).cast(part.schema[parent_col].dataType).alias(parent_col),
        F.lit(None).cast("string").alias(label_col))
    walk = walk_forest(part.union(starts), id_col, parent_col, label_col, sep=sep)

    # A start stands for its stored path, so its own empty element is taken off again.
    joined = walk.join(above, walk[ROOT] == above["__from"], "left")
    on = F.col("__from").isNotNull()
    rows = joined.filter(~on | (F.col(DEPTH) > 1)).select(
        *[c for c in walk.columns if c not in (ROOT, DEPTH, PATH, LINEAGE)],
        F.when(on, F.col("__root")).otherwise(F.col(ROOT)).alias(ROOT),
        F.when(on, F.col("__depth") + F.col(DEPTH) - 1).otherwise(F.col(DEPTH)).alias(DEPTH),
        F.when(on, F.concat("__path", F.expr(f"substring({PATH}, {len(sep) + 1})")))
        .otherwise(F.col(PATH)).alias(PATH),
        F.when(on, F.concat("__lineage", F.expr(f"slice({LINEAGE}, 2, size({LINEAGE}))")))
        .otherwise(F.col(LINEAGE)).alias(LINEAGE))
    return rows, again


def unreachable_nodes(nodes: DataFrame, reached: DataFrame, id_col: str,
                      parent_col: str) -> DataFrame:
    """Nodes absent from a walk, with the reason their upward walk does not end at a root.

    ``reason`` is ``'missing_parent'`` when following parents upward reaches a parent id
    that is not a node (``first_missing`` names it), and ``'cycle'`` when the walk
    comes back to a node already visited. Chains under a missing parent are found with
    a second downward walk from their top node; whatever that walk does not reach
    hangs on a cycle.
    """
    ids = nodes.select(F.col(id_col).alias("__id")).distinct()
    lost = nodes.join(reached.select(id_col).distinct(), id_col, "left_anti")
    flagged = (lost.join(ids, lost[parent_col] == ids["__id"], "left")
               .withColumn("__head", F.col("__id").isNull()).drop("__id"))
    chains = walk_forest(flagged, id_col, parent_col, roots=F.col("__head"),)
    heads = flagged.filter("__head").select(F.col(id_col).alias(ROOT),
                                            F.col(parent_col).alias("first_missing"))
    missing = chains.select(id_col, ROOT).join(heads, ROOT).select(id_col, "first_missing")
    return (lost.join(missing, id_col, "left")
            .select(id_col, parent_col,
                    F.when(F.col("first_missing").isNull(), F.lit("cycle"))
                    .otherwise(F.lit("missing_parent")).alias("reason"),
                    "first_missing"))
