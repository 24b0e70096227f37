"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A fingerprint sums up the word shingles of a text in 64 bits, and near copies differ
in few of them. Two fingerprints within the wanted distance always meet halfway: some
value lies within half the distance of both. So every fingerprint emits all values
within half the distance, equal values meet after a shuffle, and no other pairs are
ever looked at.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_column, texts_of
from tillroll.llm.components import connected_components
from tillroll.session import new_run_dir

BITS = 64
# Values that one group of fingerprints emits in memory at a time.
VALUES_AT_ONCE = 1 << 21


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text: bit i is set if it is set in over half the shingle hashes.

    ASCII letters are lower-cased and ASCII white space separates words. A text with
    fewer words than a shingle is one shingle; a text without words gives zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    ones, total = np.zeros(BITS, np.int64), len(words) - size + 1
    for start in range(0, total, 1 << 16):
        end = min(start + (1 << 16), total)
        shingles = zip(*(words[start + i : end + i] for i in range(size)))
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64, end - start
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def smallest_links(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of the linked group of each of ``n`` members."""
    label = np.arange(n)
    while True:
        high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        apart = high != low
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]


@lru_cache(maxsize=256)
def _flips(width: int, count: int) -> np.ndarray:
    """Every value with ``count`` bits set among the lowest ``width``."""
    return np.array(
        [sum(1 << i for i in bits) for bits in combinations(range(width), count)], np.uint64
    )


def _meet(prints: np.ndarray, spent: np.ndarray, owner: np.ndarray, width: int, distance: int):
    """Yield arrays of linked owners, from values that differ in the lowest ``width`` bits.

    ``spent`` counts the bits already flipped above them. A group that would emit too
    many values is halved on its highest free bit, which keeps memory bounded.
    """
    far, near = ceil(distance / 2), distance // 2
    if len(prints) < 2:
        return
    emitted = sum(
        int((spent + c <= far).sum()) * comb(width, c) for c in range(far + 1)
    )
    if emitted > VALUES_AT_ONCE and width > far:
        bit = (prints >> np.uint64(width - 1)) & np.uint64(1)
        for side in (0, 1):
            cost = spent + (bit != side)
            keep = cost <= far
            yield from _meet(prints[keep], cost[keep], owner[keep], width - 1, distance)
        return
    mask = np.uint64((1 << width) - 1)
    values, owners, used = [], [], []
    for count in range(far + 1):
        can, flips = np.flatnonzero(spent + count <= far), _flips(width, count)
        values.append(((prints[can] & mask)[:, None] ^ flips[None, :]).ravel())
        owners.append(np.repeat(owner[can], len(flips)))
        used.append(np.repeat((spent[can] + count).astype(np.int8), len(flips)))
    values, owners, used = map(np.concatenate, (values, owners, used))
    order = np.argsort(values)
    values = values[order]
    same = np.r_[False, values[1:] == values[:-1]]
    shared = same | np.r_[same[1:], False]
    start, order = ~same[shared], order[shared]
    if not len(order):
        return
    # Link all to one that spent at most the near half, so that no link is too long.
    run, members = np.cumsum(start) - 1, owners[order]
    places = np.where(used[order] <= near, np.arange(len(order)), len(order))
    centre = np.minimum.reduceat(places, np.flatnonzero(start))[run]
    known = centre < len(order)
    yield members[centre[known]], members[known]


def _link_block(key: tuple, rows: pd.DataFrame, prefix: int, distance: int) -> pd.DataFrame:
    """Links between the fingerprints that can emit values starting with one block's bits."""
    prints = np.unique(rows["print"].to_numpy(np.int64).view(np.uint64))
    width, n = BITS - prefix, len(prints)
    spent = np.bitwise_count((prints >> np.uint64(width)) ^ np.uint64(key[0])) if prefix else np.zeros(n)
    label = np.arange(n)
    for a, b in _meet(prints, spent.astype(np.int64), np.arange(n), width, distance):
        close = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        a, b = a[close], b[close]
        label = smallest_links(n, np.r_[a, np.arange(n)], np.r_[b, label])
    linked = np.flatnonzero(label != np.arange(n))
    return pd.DataFrame(
        {"a": prints[linked].view(np.int64), "b": prints[label[linked]].view(np.int64)}
    )


def link_fingerprints(prints: DataFrame, count: int, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has one long column ``print`` and about ``count`` rows. The emitted
    values are dealt out by their leading bits: a fingerprint travels once to each
    block that its values can reach and emits them there, so the shuffle stays small.
    The number of leading bits grows with the input, and with it the number of blocks.
    """
    reach = ceil(distance / 2)
    emitted = count * sum(comb(BITS, c) for c in range(reach + 1))
    prefix = min(max(0, ceil(log2(max(1, emitted / VALUES_AT_ONCE)))), 30)
    offsets = [int(m) for c in range(min(reach, prefix) + 1) for m in _flips(prefix, c)]
    # A shift by 64 places is none at all, so a single block has its own rule.
    leading = F.shiftrightunsigned("print", BITS - prefix) if prefix else F.lit(0).cast("long")
    reached = F.transform(F.array(*[F.lit(o).cast("long") for o in offsets]), lambda o: o.bitwiseXOR(leading))
    return (
        prints.select(F.explode(reached).alias("block"), "print")
        .groupBy("block")
        .applyInPandas(lambda key, rows: _link_block(key, rows, prefix, distance), "a long, b long")
    )


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 4, max_bits: int = 4,
) -> DataFrame:
    """The fingerprint and near-copy group of every document.

    One row per input row: the id, ``fingerprint`` (long) and ``component_id``, the
    smallest id among all documents reachable over links of at most ``max_bits``
    differing bits, itself included. Null and empty texts have fingerprint zero and
    link like any other. Repeated rows stay. A row without an id takes part, and has a
    null ``component_id`` only if its whole group has no id. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-copies")

    def prepare():
        def run(column):
            found = np.array([fingerprint(t, shingle_words) for t in texts_of(column)], np.uint64)
            return [pa.array(found.view(np.int64))]
        return run

    slim = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    map_column(slim, "text", prepare, "print long").write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    prints.groupBy("print").agg(F.min("id").alias("low")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    links = link_fingerprints(distinct.select("print"), distinct.count(), max_bits)
    groups = connected_components(links).withColumnRenamed("node", "print")
    lowest = (
        groups.join(distinct, "print").groupBy("component").agg(F.min("low").alias("lowest"))
    )
    linked = groups.join(lowest, "component").select("print", "lowest")
    component = distinct.join(linked, "print", "left").select(
        "print", F.coalesce("lowest", "low").alias("component_id")
    )
    return prints.join(component, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each near-copy group, and rows without an id."""
    found = near_copies(docs, id_col, text_col)
    copies = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(copies, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
