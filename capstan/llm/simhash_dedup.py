"""Near-duplicate texts by SimHash fingerprints, searched in BK-trees.

A fingerprint bit is set if it is set in over half of the hashes of a text's word
shingles. Texts whose fingerprints differ in few bits are linked, and linked texts form a
group.

Distinct fingerprints are dealt to shards by blocks of their bits: with n blocks and a
radius of r, two linked fingerprints agree in at least n - r blocks, so they meet in the
shard of some choice of n - r blocks. More blocks make for more and smaller shards; their
number is raised until a fingerprint has little company in its shards. A shard's fingerprints go one by
one into a BK-tree, whose nodes keep their children by integer distance, and each is first
searched for by following only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.llm.words import slices
from capstan.operators.components import connected_components
from capstan.session import materialize
from capstan.sources.tables import read_table

HASH_SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text, A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    count = max(1, len(words) - shingle_words + 1)
    starts = np.r_[0, ends[:-1]][:count].tolist()
    stops = (ends[-count:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, stops, strict=True)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (a signed long) of every text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                column = pc.fill_null(part.column("text"), "").cast(pa.large_binary())
                found = [fingerprint(x.as_buffer().to_pybytes(), shingle_words) for x in column]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                    ["doc_id", "fingerprint"])

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compute, "doc_id long, fingerprint long")


class Node:
    """A value of a BK-tree with its children by distance. ``group`` is one that the whole subtree
    belongs to, or None if it is mixed or unknown."""

    __slots__ = ("value", "children", "group")

    def __init__(self, value: int, group: int | None = None) -> None:
        self.value, self.children, self.group = value, {}, group


class BKTree:
    """Integers by Hamming distance: a node is a value and its children by distance."""

    def __init__(self) -> None:
        self.root: Node | None = None

    def search(self, value: int, radius: int,
               joined: Callable[[int | None], bool] = lambda group: False) -> Iterator[int]:
        """All values within the radius. Subtrees of a group for which ``joined`` holds, asked
        when their turn comes, are passed over."""
        open_ = [self.root] if self.root else []
        while open_:
            node = open_.pop()
            if joined(node.group):
                continue
            distance = (node.value ^ value).bit_count()
            if distance <= radius:
                yield node.value
            open_ += [child for edge, child in node.children.items() if abs(edge - distance) <= radius]

    def add(self, value: int, joined: Callable[[int | None], bool] = lambda group: False) -> None:
        """Add a value; ``joined`` tells whether a group is its own."""
        node = self.root
        if node is None:
            self.root = Node(value, value)
            return
        while distance := (node.value ^ value).bit_count():
            if not joined(node.group):
                node.group = None
            if distance not in node.children:
                node.children[distance] = Node(value, value)
                return
            node = node.children[distance]

    def mark(self, head: Callable[[int], int]) -> None:
        """Note for every subtree whether it is all of one group; ``head`` names a value's."""
        order = [self.root] if self.root else []
        for node in order:
            order += node.children.values()
        for node in reversed(order):
            own = head(node.value)
            alike = all(c.group is not None and head(c.group) == own for c in node.children.values())
            node.group = own if alike else None


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Pairs within the radius that join the values of a shard as all such pairs would.

    A pair whose ends are joined already is left out, so a shard has fewer pairs than values,
    however alike they are. Nor is it looked for: once a value is joined to a group, subtrees that
    are all of that group are passed over. As groups grow together, the tree is marked anew each
    time that it has grown by half.
    """
    tree, group = BKTree(), {}

    def head(value: int) -> int:
        while group[value] != value:
            group[value] = group[group[value]]
            value = group[value]
        return value

    marked = 16
    for number, value in enumerate(values):
        if 2 * number > 3 * marked:
            tree.mark(head)
            marked = number
        group.setdefault(value, value)
        joined = lambda other, value=value: other is not None and head(other) == head(value)
        for near in tree.search(value, radius, joined):
            if (one := head(near)) != (other := head(value)):
                group[one] = other
                yield near, value
        tree.add(value, joined)


def shard_keys(value: Column, blocks: int, radius: int) -> Column:
    """The shards of a fingerprint: one for each choice of blocks that may agree."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    signed = [int(np.uint64(sum(choice)).view(np.int64))
              for choice in combinations(masks, blocks - radius)]
    return F.array(*(F.struct(F.lit(i).alias("choice"), value.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)))


def link_fingerprints(distinct: DataFrame, radius: int, company: int = 500) -> DataFrame:
    """Links (a, b) that join the distinct fingerprints as all pairs within the radius do.

    ``company``: with how many others a fingerprint may share a shard on average.
    """

    def shards(blocks: int) -> DataFrame:
        return distinct.select("fingerprint", F.explode(
            shard_keys(F.col("fingerprint"), blocks, radius)).alias("shard"))

    for blocks in range(radius + 1, radius + 5):
        sizes = shards(blocks).groupBy("shard").count()
        mean = sizes.agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0]
        if (mean or 0) <= company:
            break

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, values = None, []
        for batch in batches:
            fields = [batch.column(c).to_pylist() for c in ("choice", "bits", "fingerprint")]
            links = []
            for choice, bits, value in zip(*fields, strict=True):
                if (choice, bits) != key:
                    links += shard_links(values, radius)
                    key, values = (choice, bits), []
                values.append(value & (1 << BITS) - 1)
            yield _links(links)
        yield _links(list(shard_links(values, radius)))

    return (shards(blocks).select("shard.*", "fingerprint").repartition("choice", "bits")
            .sortWithinPartitions("choice", "bits").mapInArrow(search, "a long, b long"))


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def near_duplicate_groups(texts: DataFrame, shingle_words: int = 4,
                          radius: int = 4) -> DataFrame:
    """The fingerprint and group of every text.

    ``texts`` has doc_id (whole number) and text; other columns are left out. A null text
    is empty; empty texts have fingerprint 0 and are linked like any others. Rows that
    repeat a doc_id are returned each. A null doc_id names no group, unless the group has
    no other. Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that can be reached over links of at most ``radius`` differing bits.
    """
    marked = materialize(fingerprints(texts, shingle_words), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                           "distinct fingerprints")
    links = materialize(link_fingerprints(distinct, radius), "links")
    linked = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    groups = connected_components(linked, links, src="a", dst="b")
    named = distinct.join(groups, distinct["fingerprint"] == groups["id"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_fingerprint = named.join(names, "component").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four bits."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4,
                         radius: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: one with the smallest doc_id.

    Documents without doc_id come last. Rows are told apart by doc_id and text, and of those
    that are equal in both one is kept.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_duplicate_groups(documents.select(key.alias("doc_id"), "text"), shingle_words,
                                   radius).select(F.col("doc_id").alias("key"), "component_id")
    sizes = documents.select(key.alias("key"), F.col("doc_id").alias("id")).groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"))
    rows = materialize(groups.distinct().join(sizes, "key"), "keys")
    first = rows.groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first")).select("first.key")
    repeated = materialize(rows.filter("copies > 1").join(first, "key", "left_semi").select("key"),
                           "repeated keys")
    left_out = rows.join(first, "key", "left_anti").select("key").union(repeated)

    # As one column, the documents' names can't clash with those used here.
    keyed = documents.select(F.struct("*").alias("document"), key.alias("key"))
    kept = keyed.join(left_out, "key", "left_anti").select("document")
    if not repeated.isEmpty():
        # By another hash, equal rows are reduced to one before they are sent anywhere.
        again = F.xxhash64("key").alias("again")
        kept = kept.union(keyed.join(repeated, "key", "left_semi").groupBy(again)
                          .agg(F.first("document").alias("document")).select("document"))
    return kept.select(*(F.col("document")[c].alias(c) for c in documents.columns))
