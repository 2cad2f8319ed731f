"""Stored tables that take changes by key and merge them when they are read.

The rows of such a table lie in layers. A merge adds a layer: the keys that changed, and the rows
that they have now. A row counts as long as no later layer holds its key. So a merge writes what
changed and nothing else, wherever in the table the keys are, and a key without rows is deleted.

The table is a view over its layers. A merge first stores the new layer, which nobody reads yet.
One catalog call then replaces the view, so readers see all of a merge or nothing of it, and
results taken before keep their rows.

Layers are folded together when they have grown as large as the one below them. There are then
few layers, each larger than all later ones together, and a row is written again only when the
table has doubled or changed about as much.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from capstan.operators.tables import (clear_expired, quote, remove_folder, retire, table_exists,
                                      version_folder)

LAYER, NEWEST = "_layer", "_newest"
STATE = "capstan.layers"


class Layers(NamedTuple):
    """What a table consists of: the common name of its two inner tables, its columns and keys,
    the number of rows and the folder of each layer, and the last batch that was merged."""

    name: str
    columns: list[str]
    keys: list[str]
    sizes: dict[int, int]
    folders: dict[int, str]
    batch: int | None

    def select(self, layers: Sequence[int]) -> str:
        """SQL for the rows that count if there were only these layers."""
        shown = ", ".join(str(n) for n in layers)
        names = ", ".join(f"r.`{c}`" for c in self.columns)
        rows = f"SELECT {names} FROM {quote(f'{self.name}_rows')} r"
        if len(layers) == 1:
            return f"{rows} WHERE r.`{LAYER}` = {shown}"
        keys = ", ".join(f"`{k}`" for k in self.keys)
        same = " AND ".join(f"r.`{k}` <=> c.`{k}`" for k in self.keys)
        return (f"{rows} LEFT JOIN (SELECT {keys}, max(`{LAYER}`) AS `{NEWEST}` "
                f"FROM {quote(f'{self.name}_keys')} WHERE `{LAYER}` IN ({shown}) GROUP BY {keys}) c "
                f"ON {same} WHERE r.`{LAYER}` IN ({shown}) "
                f"AND (c.`{NEWEST}` IS NULL OR c.`{NEWEST}` <= r.`{LAYER}`)")


def stored_layers(spark: SparkSession, target: str) -> Layers:
    """The layers of a table made by :func:`store_by_key`."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote(target)}").collect()
    state = Layers(*json.loads({r.key: r.value for r in rows}[STATE]))
    return state._replace(sizes={int(n): size for n, size in state.sizes.items()},
                          folders={int(n): place for n, place in state.folders.items()})


def _create(spark: SparkSession, name: str, target: str, fields: Sequence[StructField]) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"CREATE TABLE {quote(name)} ({columns}, `{LAYER}` INT) USING parquet "
              f"PARTITIONED BY (`{LAYER}`) LOCATION '{version_folder(spark, target)}'")


def _add_layer(spark: SparkSession, target: str, state: Layers, rows: DataFrame,
               keys: DataFrame | None) -> Layers:
    """Store a layer that no view shows yet."""
    number = max(state.sizes, default=-1) + 1
    folder, size = version_folder(spark, target), 0
    try:
        for part, content in (("rows", rows), ("keys", keys)):
            if content is not None:
                content.write.mode("errorifexists").parquet(f"{folder}/{part}")
                size = max(size, spark.read.schema(content.schema).parquet(f"{folder}/{part}").count())
    except Exception:
        remove_folder(spark, folder)
        raise
    for part, content in (("rows", rows), ("keys", keys)):
        if content is not None:
            table, layer = quote(f"{state.name}_{part}"), f"PARTITION (`{LAYER}` = {number})"
            # A merge that stopped before its end may have left this number.
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {layer}")
            spark.sql(f"ALTER TABLE {table} ADD {layer} LOCATION '{folder}/{part}'")
    return state._replace(sizes={**state.sizes, number: size},
                          folders={**state.folders, number: folder})


def _publish(spark: SparkSession, target: str, state: Layers) -> None:
    noted = json.dumps(state).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW {quote(target)} TBLPROPERTIES ('{STATE}' = '{noted}') AS "
              f"{state.select(sorted(state.sizes))}")


def store_by_key(df: DataFrame, target: str, keys: Sequence[str],
                 batch: int | None = None) -> DataFrame:
    """Store ``df`` as ``target``, to be kept current by :func:`refresh_keys`."""
    spark = df.sparkSession
    before = stored_layers(spark, target) if table_exists(spark, target) else None
    state = Layers(f"{target}_{uuid.uuid4().hex}", df.columns, list(keys), {}, {}, batch)
    _create(spark, f"{state.name}_rows", target, df.schema.fields)
    _create(spark, f"{state.name}_keys", target, [df.schema[k] for k in keys])
    _publish(spark, target, _add_layer(spark, target, state, df, None))
    if before:
        drops = [f"DROP TABLE IF EXISTS {quote(f'{before.name}_{part}')}" for part in ("rows", "keys")]
        for folder in before.folders.values():
            retire(spark, folder, *drops)
    clear_expired(spark)
    return spark.table(target)


def refresh_keys(spark: SparkSession, target: str, recomputed: DataFrame, changed_keys: DataFrame,
                 batch: int | None = None) -> DataFrame:
    """Merge by key: rows of ``target`` whose key is in ``changed_keys`` are replaced by
    the ``recomputed`` rows of those keys; keys that no longer produce rows disappear.

    ``target`` was made by :func:`store_by_key`. Keys are compared with NULL-safe equality, and
    applying the same change twice leaves the table as after the first. ``batch`` is noted in the
    same step, for callers that must not merge a batch twice.
    """
    state = stored_layers(spark, target)
    changed = changed_keys.select(*state.keys).distinct()
    fresh = recomputed.join(changed, [recomputed[k].eqNullSafe(changed[k]) for k in state.keys],
                            "left_semi").select(*state.columns)
    state = _add_layer(spark, target, state, fresh, changed)._replace(batch=batch)
    _publish(spark, target, state)
    _fold(spark, target, state)
    clear_expired(spark)
    return spark.table(target)


def _fold(spark: SparkSession, target: str, state: Layers) -> None:
    """Write the latest layers as one if together they are as large as the layer before them."""
    numbers = sorted(state.sizes, reverse=True)
    folded, size = numbers[:1], state.sizes[numbers[0]]
    for number in numbers[1:]:
        if state.sizes[number] > size:
            break
        folded.append(number)
        size += state.sizes[number]
    if len(folded) == 1:
        return
    keys = None
    if len(folded) < len(numbers):
        shown = ", ".join(map(str, folded))
        keys = (spark.table(f"{state.name}_keys").filter(f"`{LAYER}` IN ({shown})")
                .select(*state.keys).distinct())
    merged = _add_layer(spark, target, state, spark.sql(state.select(folded)), keys)
    _publish(spark, target, merged._replace(
        sizes={n: s for n, s in merged.sizes.items() if n not in folded},
        folders={n: f for n, f in merged.folders.items() if n not in folded}))
    for number in folded:
        retire(spark, state.folders[number], *(
            f"ALTER TABLE {quote(f'{state.name}_{part}')} DROP IF EXISTS "
            f"PARTITION (`{LAYER}` = {number})" for part in ("rows", "keys")))
