"""Remove passages that an earlier document, or the same one, already holds.

A passage counts as repeated if its bytes lie in a window of ``length`` bytes that also
starts earlier. Equal windows have an equal smallest hash of the short strings in them,
which brings them together after a shuffle. Neighbouring windows mostly have it in
the same place, and travel as one piece. Equal pieces are settled by their hashes. Where pieces with the same
smallest hash differ, a suffix array over their texts finds the windows that they share.
A phrase shorter than a window can give very many different pieces the same smallest
hash. Their windows travel on their own, each to where its equals are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.suffixes import byte_words, common_prefixes, suffix_array
from tillroll.session import new_run_dir

# Bytes in the strings whose hashes are compared: a power of two from 8.
GRAM = 32
PLACE = np.uint64((1 << 31) - 1)
# Different pieces with one smallest hash that are compared as texts. Beyond that, each of
# their windows is hashed as a whole, so that no task has to hold them together.
CROWD = 5_000
# Window hashes that leave a task at a time.
HASHED_ROWS = 100_000
# Bytes that a task sorts at a time; pieces that may share windows stay together.
SHARD_BYTES = 1 << 21


def string_hashes(data: bytes, size: int) -> np.ndarray:
    """Hashes of the strings of ``size`` bytes, a power of two from 8, that start at each position."""
    words = byte_words(data)
    multiplier, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(31)
    found, reach = (words ^ (words >> shift)) * multiplier, 8
    while reach < size:
        found = found[:-reach] + (found[reach:] ^ (found[reach:] >> shift)) * multiplier
        found, reach = (found ^ (found >> shift)) * multiplier, 2 * reach
    return found


def window_pieces(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows whose smallest hash lies in one place: first window, number, hash."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = string_hashes(data, GRAM)
    # The low bits tell equal hashes apart by their place, so that the leftmost one wins.
    width, reach = length - GRAM + 1, 1
    low = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    low = np.minimum(low[: len(grams) - width + 1], low[width - reach :])
    first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    return first, np.diff(np.append(first, len(low))), grams[(low[first] & PLACE).astype(np.int64)]


def _likely_shared(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which of its windows have a hash that another window has too."""
    counts = np.array([len(p) - length + 1 for p in pieces], np.int64)
    starts = np.cumsum(counts + length - 1) - counts - length + 1
    data = b"".join(pieces)
    # Two strings that overlap cover a window.
    part = 1 << (length.bit_length() - 1)
    hashes = string_hashes(data, part)
    ends = np.cumsum(counts)
    at = np.arange(int(ends[-1])) + np.repeat(starts - ends + counts, counts)
    own = hashes[at] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[at + length - part]
    order = np.argsort(own)
    equal = own[order[1:]] == own[order[:-1]]
    shared = np.zeros(len(own), bool)
    shared[order[1:][equal]] = shared[order[:-1][equal]] = True
    return np.split(shared, ends[:-1])


def repeated_windows(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which of its windows also start earlier in these pieces.

    Sorting suffixes takes most of the time, so it is left to rows of windows whose hash occurs
    twice, and to the first of equal rows.
    """
    flags = [np.zeros(len(p) - length + 1, bool) for p in pieces]
    rows = [
        (piece, first, count)
        for piece, shared in enumerate(_likely_shared(pieces, length))
        if shared.any()
        for first, count in zip(*(a.tolist() for a in _rows_of(shared)))
    ]
    if rows:
        texts: dict[bytes, tuple[int, int, int]] = {}
        for piece, first, count in rows:
            flags[piece][first : first + count] = True
            texts.setdefault(pieces[piece][first : first + count + length - 1], (piece, first, count))
        for (piece, first, count), again in zip(texts.values(), _sorted_repeats(list(texts), length)):
            flags[piece][first : first + count] = again
    return flags


def _sorted_repeats(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """``repeated_windows`` by a suffix array over all the pieces."""
    sizes = np.array([len(p) for p in pieces], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    # Symbol 1 closes a piece and 0 the whole text, so bytes are moved up by two.
    data = b"\0".join(pieces) + b"\0"
    text = np.frombuffer(data, np.uint8).astype(np.int64) + 2
    text[starts + sizes] = 1
    text = np.append(text, 0)
    order = suffix_array(text, 258)[1:]
    same = common_prefixes(data, order, length)[order]
    room = np.zeros(len(data), bool)
    for start, size in zip(starts.tolist(), sizes.tolist()):
        room[start : start + size - length + 1] = True
    # Suffixes that share a whole window lie next to each other. Those that reach over the
    # end of their piece are left out.
    whole = room[order]
    order, group = order[whole], np.cumsum(~same)[whole]
    begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    earliest = np.repeat(np.minimum.reduceat(order, begins), np.diff(np.append(begins, len(order))))
    again = np.zeros(len(data), bool)
    again[order[order > earliest]] = True
    return [again[s : s + n - length + 1] for s, n in zip(starts.tolist(), sizes.tolist())]


def _rows_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of each row of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def _sorted_rows(batch: pa.RecordBatch, columns: list[str]) -> pa.Array:
    """Row numbers in the order of some columns, null last."""
    return pc.sort_indices(batch.select(columns), sort_keys=[(c, "ascending") for c in columns])


def _cut(batches: Iterator[pa.RecordBatch], length: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Cut texts into pieces, and settle those that repeat within the batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts, rows, before = batch.column(2), [], None
        for row in _sorted_rows(batch, ["id", "text_hash"]).to_pylist():
            name = (batch.column(0)[row], batch.column(1)[row])
            if name == before:
                continue  # the same row again
            before, data = name, (texts[row].as_py() or "").encode("utf-8", "surrogatepass")
            first, count, key = window_pieces(data, length)
            ends = (first + count + length - 1).tolist()
            body = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), ends)]
            rows.append((np.full(len(first), row), first, count, key, np.array(body, np.uint64)))
        row, first, count, key, body = (np.concatenate(c) for c in zip(*rows))
        order = np.lexsort((body, key))
        key_, body_ = key[order], body[order]
        again = np.zeros(len(row), bool)
        again[order[1:]] = (key_[1:] == key_[:-1]) & (body_[1:] == body_[:-1])
        # Repeated neighbours become one row.
        joined = again[1:] & again[:-1] & (row[1:] == row[:-1])
        begins = np.flatnonzero(np.concatenate([[True], ~joined])) if len(row) else np.zeros(0, np.int64)
        total = np.add.reduceat(count, begins) if len(begins) else begins
        again, at = again[begins], pa.array(row[begins])
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(at), batch.column(1).take(at), pa.array(first[begins]), pa.array(total),
            pa.array(key[begins].view(np.int64), mask=again), pa.array(body[begins].view(np.int64), mask=again),
        ], names)


def _texts_of_pieces(batches: Iterator[pa.RecordBatch], length: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Fetch the texts of wanted pieces, or the hashes of all their windows if they are crowded.

    A window's own hash becomes its key, and the piece's key stays beside it in ``within``.
    """
    def packed(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        row, start, key, within, body = zip(*rows)
        at = pa.array(row)
        return pa.RecordBatch.from_arrays([
            batch.column(0).take(at), batch.column(1).take(at), pa.array(start, pa.int64()),
            pa.array(key, pa.int64()), pa.array(within, pa.int64()), pa.array(body, pa.binary()),
        ], names)

    for batch in batches:
        rows = []
        for row, (text, wanted) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
            data = (text or "").encode("utf-8", "surrogatepass")
            for piece in wanted:
                start, count, key = piece["first"], piece["count"], piece["key"]
                if not piece["crowded"]:
                    rows.append((row, start, key, None, data[start : start + count + length - 1]))
                    continue
                for first in range(start, start + count):
                    own = xxhash.xxh3_64_intdigest(data[first : first + length]) - (1 << 63)
                    rows.append((row, first, own, key, None))
                if len(rows) >= HASHED_ROWS:
                    yield packed(batch, rows)
                    rows = []
        if rows:
            yield packed(batch, rows)


def _compare(batches: Iterator[pa.RecordBatch], length: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Find shared windows among pieces that come sorted by their hash.

    Hashed windows come with the earliest of equal ones first, so all others are repeated.
    """
    def found(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        batch = batch.take(_sorted_rows(batch, ["id", "text_hash", "first"]))
        flags = repeated_windows(batch.column(5).to_pylist(), length)
        rows = [_rows_of(f) for f in flags]
        at = pa.array(np.repeat(np.arange(len(rows)), [len(first) for first, _ in rows]))
        first = np.concatenate([first for first, _ in rows]) + batch.column(2).take(at).to_numpy()
        return pa.RecordBatch.from_arrays([
            batch.column(0).take(at), batch.column(1).take(at),
            pa.array(first), pa.array(np.concatenate([count for _, count in rows])),
        ], names)

    held, size, before = [], 0, (None, None)
    for batch in batches:
        hashed = batch.filter(pc.is_null(batch.column(5)))
        if hashed.num_rows:
            key, within = hashed.column(3).to_numpy(), hashed.column(4).to_numpy()
            again = np.append((key[0], within[0]) == before, (key[1:] == key[:-1]) & (within[1:] == within[:-1]))
            before, found_again = (key[-1], within[-1]), hashed.filter(pa.array(again))
            ones = pa.array(np.ones(found_again.num_rows, np.int64))
            yield pa.RecordBatch.from_arrays([*found_again.columns[:3], ones], names)
            batch = batch.filter(pc.is_valid(batch.column(5)))
        while batch.num_rows:
            # A shard may end only where the hash changes.
            keys = batch.column(3).to_numpy()
            ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
            if size >= SHARD_BYTES and held[-1].column(3)[-1].as_py() != keys[0]:
                yield found(held)
                held, size = [], 0
            sizes = size + np.cumsum(pc.binary_length(batch.column(5)).to_numpy())
            full = np.flatnonzero(sizes[ends - 1] >= SHARD_BYTES)
            end = int(ends[full[0]]) if len(full) else len(keys)
            held.append(batch.slice(0, end))
            size, batch = int(sizes[end - 1]), batch.slice(end)
    if held:
        yield found(held)


def remove_repeats(
    docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every byte out of the texts that lies in a repeated window.

    One row per input row: the id, ``n_bytes`` of the text in UTF-8, ``removed``, an array
    of cut spans (``start``, ``end``) in bytes, and ``kept``, the remaining bytes. Windows
    start earlier in a text with a smaller id, or further ahead in the same text. Rows
    without an id come last; among rows with one id the text's hash decides. Rows that
    repeat both id and text count as one document. Null and empty texts, and those
    shorter than a window, stay as they are. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeats")
    texts = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{text_col}`")).alias("text_hash"),
        F.col(f"`{text_col}`").alias("text"),
    )
    name = StructType(texts.schema.fields[:2])

    def mapped(df: DataFrame, step, fields: str) -> DataFrame:
        schema = StructType(name.fields + StructType.fromDDL(fields).fields)
        names = schema.names
        return df.mapInArrow(lambda batches: step(batches, length, names), schema)

    def meet(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Join on id and text hash, where a null id equals another."""
        right = right.withColumnsRenamed({"id": "id_", "text_hash": "hash_"})
        same = F.col("id").eqNullSafe(F.col("id_")) & (F.col("text_hash") == F.col("hash_"))
        return left.join(right, same, how).drop("id_", "hash_")

    mapped(texts, _cut, "first long, count long, key long, body long").write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    by_key = Window.partitionBy("key")
    in_body = Window.partitionBy("key", "body").orderBy(F.col("id").asc_nulls_last(), "text_hash", "first")
    (
        pieces.where("key is not null")
        .withColumn("again", F.rank().over(in_body) > 1)
        .withColumn("differ", F.min("body").over(by_key) != F.max("body").over(by_key))
        .withColumn("crowded", F.count(F.when(~F.col("again"), 1)).over(by_key) > CROWD)
        .where("again or differ")
        .write.parquet(f"{folder}/met")
    )
    met = spark.read.parquet(f"{folder}/met")
    wanted = (
        met.where("not again").groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct("first", "count", "key", "crowded")).alias("wanted"))
    )
    bodies = mapped(
        meet(texts, wanted, "inner").select("id", "text_hash", "text", "wanted"),
        _texts_of_pieces, "first long, key long, within long, body binary",
    )
    together = bodies.repartition("key").dropDuplicates(["key", "id", "text_hash", "first"])
    order = ["key", "within", F.col("id").asc_nulls_last(), "text_hash", "first"]
    mapped(
        together.select(bodies.columns).sortWithinPartitions(*order), _compare, "first long, count long"
    ).write.parquet(f"{folder}/shared")
    place = ["id", "text_hash", "first", "count"]
    spans = (
        pieces.where("key is null").select(place)
        .union(met.where("again").select(place))
        .union(spark.read.parquet(f"{folder}/shared").select(place))
        .groupBy("id", "text_hash")
        .agg(F.collect_list(F.struct("first", "count")).alias("spans"))
    )
    schema = StructType(name.fields[:1] + StructType.fromDDL(
        "n_bytes long, removed array<struct<start:long,end:long>>, kept binary").fields)

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = (text or "").encode("utf-8", "surrogatepass")
                gone: list[dict[str, int]] = []
                for start, end in sorted((s["first"], s["first"] + s["count"] + length - 1) for s in spans or ()):
                    if gone and start <= gone[-1]["end"]:
                        gone[-1]["end"] = max(gone[-1]["end"], end)
                    else:
                        gone.append({"start": start, "end": end})
                bounds = [0, *(b for s in gone for b in (s["start"], s["end"])), len(data)]
                sizes.append(len(data))
                removed.append(gone)
                kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(kept, pa.binary()),
            ], schema.names)

    return (
        meet(texts, spans, "left").select("id", "text", "spans").mapInArrow(cut_out, schema)
        .withColumnRenamed("id", id_col)
    )
