"""Pack tokenized documents into fixed-length training sequences of balanced cost."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tillroll.llm.batches import small_batches, texts_of
from tillroll.llm.bpe import codec, read_definition

# Tokens that a task gathers at least before it packs them.
TOKENS_AT_ONCE = 1 << 21
# Documents that a task tokenizes together. Fewer take less memory, more share the look-up of their words.
DOCUMENTS_AT_ONCE = 2048


def plan_sequences(lengths: list[int], capacity: int, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Deal documents out over sequences: rows (document, start, length, sequence).

    A piece of n tokens costs ``n + quadratic * n * n``, for its linear layers and its
    attention. Documents come longest first, each to the sequence of lowest cost that
    still has room for it. One that fits nowhere is cut at the roomiest sequence. Parts
    of ``capacity`` tokens fill a sequence of their own. The room of all sequences is
    exactly that of all tokens: what does not fill a whole sequence goes to sequences
    whose lengths are powers of two, which need no padding.
    """
    plan, rest, sequence = [], [], 0
    for document, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            plan.append((document, start, capacity, sequence))
            sequence += 1
        if length > whole:
            rest.append((whole - length, document, whole))
    tokens = -sum(size for size, _, _ in rest)
    left = tokens % capacity
    room = np.array(
        [capacity] * (tokens // capacity) + [1 << b for b in reversed(range(left.bit_length())) if left >> b & 1],
        np.int64,
    )
    cost = np.zeros(len(room))
    heapify(rest)
    while rest:
        size, document, start = heappop(rest)
        length = -size
        choice = int(np.where(room >= length, cost, np.inf).argmin())
        if room[choice] < length:
            choice = int(room.argmax())
            taken = int(room[choice])
            heappush(rest, (taken - length, document, start + taken))
            length = taken
        plan.append((document, start, length, sequence + choice))
        room[choice] -= length
        cost[choice] += length + quadratic * length * length
    return plan


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048,
    quadratic: float = 1 / 4096, id_col: str = "doc_id", text_col: str = "text", checksums: bool = False,
) -> DataFrame:
    """Tokenize documents and cut them into pieces of full training sequences.

    One row per piece: the id, ``start`` (tokens of its document before it), ``length``,
    ``ids``, ``doc_tokens`` (of the whole document with its closing ``end_id``),
    ``sequence_id`` and ``offset`` in the sequence. A sequence holds ``capacity`` tokens
    or a smaller power of two. A null or empty text is the ``end_id`` alone. Repeated
    rows are packed each for itself. Other columns are ignored. With ``checksums`` there is
    ``ids_crc32`` in place of ``ids``, over them as little-endian 32-bit numbers.

    Tasks pack what they read, a few batches at a time: no token is
    shuffled, and no task depends on how documents are spread.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    slim = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").alias("text"))
    schema = StructType(
        [StructField(id_col, slim.schema[0].dataType)]
        + [StructField(name, LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    )
    schema = schema.add("ids_crc32", LongType()) if checksums else schema.add("ids", ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, next_id = codec(shared.value), TaskContext.get().partitionId() << 40

        def packed(keys: list[pa.Array], found: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal next_id
            plan = sorted(plan_sequences([len(t) for t in found], capacity, quadratic), key=lambda p: p[3])
            document, start, length, sequence = np.array(plan, np.int64).reshape(-1, 4).T
            ends = np.r_[0, np.cumsum(length)]
            first = np.searchsorted(sequence, sequence)
            pieces = [found[d][s : s + n] for d, s, n, _ in plan]
            if checksums:
                ids = pa.array([crc32(piece.astype("<u4", copy=False)) for piece in pieces], pa.int64())
            else:
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(pieces)))
            columns = [
                pa.concat_arrays(keys).take(pa.array(document)),
                pa.array(start), pa.array(length),
                pa.array(np.array([len(t) for t in found], np.int64)[document]),
                pa.array(sequence + next_id), pa.array(ends[:-1] - ends[first]), ids,
            ]
            next_id += int(sequence[-1]) + 1
            return pa.RecordBatch.from_arrays(columns, schema.names)

        keys, found, size = [], [], 0
        for batch in small_batches(batches, DOCUMENTS_AT_ONCE):
            keys.append(batch.column(0))
            encoded = [np.append(ids, np.int32(end_id)) for ids in coder.encode(texts_of(batch.column(1)))]
            found += encoded
            size += sum(map(len, encoded))
            if size >= TOKENS_AT_ONCE:
                yield packed(keys, found)
                keys, found, size = [], [], 0
        if found:
            yield packed(keys, found)

    return slim.mapInArrow(run, schema)
