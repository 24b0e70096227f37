"""Merkle manifest of a dataset: one digest that any changed, missing or added row would alter.

Rows are the leaves of one tree per group, and the roots of the groups are the leaves of a
last tree. Every row gets a witness, the digests beside its path to the root, with which it can
be checked alone.

Trees grow by appending. A finished subtree carries the witnesses of its leaves as far as
they are known, and when its siblings are finished, each witness grows by their digests. Tasks
append aligned blocks of leaves on their own. The roots of the blocks are then appended in the
same way, block by block, until every tree has one root.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.session import new_run_dir

FAN_OUT = 3
# Levels that one task builds: 729 leaves, so that a task stays small whatever a tree's size.
BLOCK_LEVELS = 6
BLOCK = FAN_OUT**BLOCK_LEVELS
DIGEST_BYTES = 32


def record_digest(*values: Column) -> Column:
    """SHA-256 of a row as bytes. Each value enters as its length in UTF-8, ``:`` and its text,
    or as ``-`` if it is null, so that no two rows give the same input."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def parent_digest(children: Sequence[bytes]) -> bytes:
    """SHA-256 over the children's digests as hex text."""
    return sha256(b"".join(child.hex().encode() for child in children)).digest()


class Subtree:
    """A finished subtree with the witnesses of its leaves up to its own root.

    A witness has two parts: ``turns`` has two bytes per level, the node's place among its
    siblings and their number, and ``siblings`` the digests of the others from left to right.
    """

    def __init__(self, digest: bytes, turns: list[bytearray], siblings: list[bytearray]):
        self.digest, self.turns, self.siblings = digest, turns, siblings


def join_siblings(run: list[Subtree]) -> Subtree:
    """The parent of finished siblings. All their witnesses grow by one level."""
    digests = [child.digest for child in run]
    for place, child in enumerate(run):
        turn, others = bytes([place, len(run)]), b"".join(digests[:place] + digests[place + 1 :])
        for turns, siblings in zip(child.turns, child.siblings):
            turns += turn
            siblings += others
    return Subtree(
        parent_digest(digests), [t for c in run for t in c.turns], [s for c in run for s in c.siblings]
    )


def append_leaves(digests: Sequence[bytes], levels: int) -> Subtree:
    """The subtree of ``levels`` levels over up to ``FAN_OUT ** levels`` leaves, appended one by one."""
    unfinished: list[list[Subtree]] = [[] for _ in range(levels + 1)]
    for digest in digests:
        unfinished[0].append(Subtree(digest, [bytearray()], [bytearray()]))
        level = 0
        while level < levels and len(unfinished[level]) == FAN_OUT:
            unfinished[level + 1].append(join_siblings(unfinished[level]))
            unfinished[level] = []
            level += 1
    for level in range(levels):
        if unfinished[level]:
            unfinished[level + 1].append(join_siblings(unfinished[level]))
    return unfinished[levels][0]


def _levels(leaves: int) -> int:
    """Levels above the leaves of a whole tree."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN_OUT), levels + 1
    return levels


def _place_in_tree(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add each node's ``place`` in its ``tree``, and the ``size`` of that.

    Nodes are sorted by ranges, so that a tree with most of them is spread over many tasks.
    A place is the row's place in its task plus the rows of the tree in the tasks before.
    """
    spark = nodes.sparkSession
    nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")
    ).write.parquet(f"{folder}/sorted")
    rows = spark.read.parquet(f"{folder}/sorted")
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    shifts = parts.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("size"),
    )
    return rows.join(shifts, ["tree", "part"]).select(
        *nodes.columns, (F.col("row") + F.col("shift")).alias("place"), "size"
    )


def _grow(nodes: DataFrame, folder: str) -> DataFrame:
    """Add each node's witness and the ``top`` of its tree.

    ``nodes`` has ``tree``, ``place``, ``size`` and ``digest``. Other columns are kept.
    """
    spark = nodes.sparkSession
    added = StructType().add("turns", "binary").add("siblings", "binary").add("top", "binary")
    blocks = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
    schema = StructType(blocks.schema.fields + added.fields)

    def append_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table["size"][0].as_py()
        grown = append_leaves(table["digest"].to_pylist(), BLOCK_LEVELS if size > BLOCK else _levels(size))
        columns = [[bytes(t) for t in grown.turns], [bytes(s) for s in grown.siblings], [grown.digest] * len(table)]
        return pa.Table.from_arrays(
            table.columns + [pa.chunked_array([pa.array(c, pa.binary())]) for c in columns], schema.names
        )

    blocks.groupBy("tree", "block").applyInArrow(append_block, schema).write.parquet(folder)
    grown = spark.read.parquet(folder)
    roots = grown.where((F.col("size") > BLOCK) & (F.col("place") % BLOCK == 0)).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest")
    )
    if roots.isEmpty():
        return grown.drop("block")
    upper = _grow(roots, f"{folder}-up").select(
        "tree", F.col("place").alias("block"),
        *[F.col(name).alias(f"upper_{name}") for name in added.names],
    )
    return _extend(grown.join(upper, ["tree", "block"], "left"), nodes.columns)


def _extend(nodes: DataFrame, kept: list[str]) -> DataFrame:
    """Lengthen witnesses by those of the subtrees they lie in, and take over their top."""
    return nodes.select(
        *kept,
        *[F.concat(name, F.coalesce(f"upper_{name}", F.lit(b""))).alias(name) for name in ("turns", "siblings")],
        F.coalesce("upper_top", "top").alias("top"),
    )


def manifest(
    rows: DataFrame, columns: Sequence[str], group_col: str, id_col: str, also: Sequence[str] = ()
) -> DataFrame:
    """Digests and witness of every row.

    Leaves are the digests of ``columns``. Those of one ``group_col`` value form a tree,
    ascending by ``id_col``. The groups' roots form the last tree, ascending by group. Nulls
    come first in both. Runs of three siblings have one parent; the last run may be shorter.

    One row per input row: the id, the columns ``also``, ``leaf``, ``subroot`` (of its group),
    ``root`` (of all), ``turns`` and ``siblings`` (the witness), digests as bytes. Rows with
    the same id in a group are ordered by their leaf. An empty table gives no rows.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "merkle")
    group = F.col(f"`{group_col}`").cast("string")
    kept = [F.col(f"`{name}`").alias(f"also{i}") for i, name in enumerate(also)]
    # A tree's name starts with a mark, so that the null group sorts before the empty one.
    rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(f"`{id_col}`").alias("id"),
        record_digest(*[F.col(f"`{name}`") for name in columns]).alias("digest"), *kept,
    ).write.parquet(f"{folder}/leaves")
    leaves = _place_in_tree(spark.read.parquet(f"{folder}/leaves"), ["id", "digest"], f"{folder}/places")
    grown = _grow(leaves, f"{folder}/groups")
    groups = grown.where("place = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("digest")
    )
    top = _grow(_place_in_tree(groups, ["group"], f"{folder}/group-places"), f"{folder}/top").select(
        F.col("group").alias("tree"), F.col("turns").alias("upper_turns"),
        F.col("siblings").alias("upper_siblings"), F.col("top").alias("upper_top"),
    )
    whole = _extend(
        grown.withColumn("subroot", F.col("top")).join(top, "tree"), ["id", *leaves.columns[3:-2], "digest", "subroot"]
    )
    return whole.select(
        F.col("id").alias(id_col), *[F.col(f"also{i}").alias(name) for i, name in enumerate(also)],
        F.col("digest").alias("leaf"), "subroot", F.col("top").alias("root"), "turns", "siblings",
    )


def fold(leaf: bytes, turns: bytes, siblings: bytes) -> bytes:
    """The root that a leaf and its witness lead to."""
    at = 0
    for place, count in zip(turns[::2], turns[1::2]):
        end = at + DIGEST_BYTES * (count - 1)
        run = [siblings[i : i + DIGEST_BYTES] for i in range(at, end, DIGEST_BYTES)]
        run.insert(place, leaf)
        leaf, at = parent_digest(run), end
    return leaf


def check_rows(found: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    """Add ``folded_root``, the root that each row's ``leaf_col`` and witness lead to.

    A row is as the manifest has it if that is the manifest's ``root``.
    """
    schema = StructType(list(found.schema.fields)).add("folded_root", "binary")
    places = [found.columns.index(name) for name in (leaf_col, "turns", "siblings")]

    def run(batches):
        for batch in batches:
            folded = [fold(*row) for row in zip(*(batch.column(i).to_pylist() for i in places))]
            yield pa.RecordBatch.from_arrays(batch.columns + [pa.array(folded, pa.binary())], schema.names)

    return found.mapInArrow(run, schema)
