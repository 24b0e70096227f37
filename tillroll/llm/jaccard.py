"""Similarity join of documents on their word n-grams, by grouped prefixes.

Two texts are similar if the sets of their n-grams largely overlap. With all n-grams in one
global order, rare ones first, such sets must share one among their first few: their prefix.
Sets with the same size and prefix form a group. Groups meet on the n-grams of their
prefixes, and pairs of groups that cannot overlap enough are filtered out. Small sketches of
the members tell most of the other pairs apart, and only what is left is compared in full.

The result is connected groups of similar texts, so a comparison whose outcome cannot change
them is left out. A first pass compares every set with one partner per shared n-gram. That
connects nearly all copies of a text, however many there are. A second pass compares whatever
shares an n-gram but is not yet connected.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import small_batches, texts_of
from tillroll.llm.components import connected_components
from tillroll.session import new_run_dir

# Counters that tell rare from common n-grams. Their number is fixed; n-grams that share one
# only make the order less apt, never the result.
COUNTERS = 1 << 20
COUNTERS_PER_ROW = 1 << 10
# Places in the filters that tell which documents need their n-grams once more, and which
# n-grams several groups share.
FILTER_PLACES = 1 << 23
MEETING_PLACES = 1 << 27
# Hashes of words that a worker remembers before it starts afresh.
KNOWN_WORDS = 1 << 17
# Sets that one task compares with the same other at a time.
SETS_AT_ONCE = 100


class WordHashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def gram_hashes(text: str, words: int, known: WordHashes) -> np.ndarray:
    """The distinct 64-bit hashes of a text's word n-grams, ascending.

    ASCII letters are lower-cased and ASCII white space separates words. A text with fewer
    words than an n-gram is one n-gram; a text without words has none.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    size = min(words, len(found))
    grams = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        # Odd factors, so that the order of the words counts.
        grams = (grams ^ hashes[i : i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def sketch(grams: np.ndarray) -> bytes:
    """One bit per place, set if an odd number of the n-grams have that place.

    There are one to two places per n-gram, and at least 64. An n-gram that only one of two sets
    has changes one bit, so sets differ in at least as many n-grams as their sketches in bits.
    """
    places = 1 << max(6, len(grams).bit_length())
    counts = np.bincount((grams & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits(counts & 1).tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """In how many bits two sketches differ, with the longer one folded to the length of the other."""
    size = min(len(a), len(b))
    rows = np.frombuffer(a + b, np.uint8).reshape(-1, size)
    return int(np.bitwise_count(np.bitwise_xor.reduce(rows)).sum())


def _map_texts(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Run ``function`` over batches of (id, text): it gets an array of ids and a list of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function((batch.column(0), texts_of(batch.column(1))) for batch in small_batches(batches))

    return df.mapInArrow(run, schema)


def _count_grams(texts: DataFrame, words: int) -> np.ndarray:
    """How common the n-grams of each counter are, as a level from 0 to 255."""

    def count(batches):
        known, counts = WordHashes(), np.zeros(COUNTERS, np.int64)
        for _, batch in batches:
            for text in batch:
                np.add.at(counts, gram_hashes(text, words, known) % np.uint64(COUNTERS), 1)
        rows = counts.reshape(-1, COUNTERS_PER_ROW)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array([rows[i].tobytes() for i in used], pa.binary())], ["row", "counts"]
        )

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in table["counts"])
        levels = np.minimum(255, 8 * np.log2(total + 1)).astype(np.uint8)
        return pa.table({"row": table["row"][:1], "levels": pa.array([levels.tobytes()], pa.binary())})

    found = _map_texts(texts, count, "row long, counts binary").groupBy("row").applyInArrow(add, "row long, levels binary")
    levels = np.zeros((COUNTERS // COUNTERS_PER_ROW, COUNTERS_PER_ROW), np.uint8)
    for row in found.toArrow().to_pylist():
        levels[row["row"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def _prefixes(texts: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Size, digest, sketch and prefix of every document's set, and the ``key`` of its group: size and prefix."""

    def run(batches):
        known = WordHashes()
        for ids, batch in batches:
            sizes, digests, sketches, keys, prefixes = [], [], [], [], []
            for text in batch:
                grams = gram_hashes(text, words, known)
                n = len(grams)
                order = np.lexsort((grams, levels[grams % np.uint64(COUNTERS)]))
                sizes.append(n)
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()))
                sketches.append(sketch(grams))
                prefix = grams[order[: n - -(-n * percent // 100) + 1]]
                keys.append(xxhash.xxh3_128_digest(prefix.tobytes() + n.to_bytes(8, "little")))
                prefixes.append(prefix.tobytes())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64())]
                + [pa.array(v, pa.binary()) for v in (digests, sketches, keys, prefixes)],
                ["id", "n", "digest", "sketch", "key", "prefix"],
            )

    return _map_texts(texts, run, "id long, n long, digest binary, sketch binary, key binary, prefix binary")


class PlaceFilter:
    """Which of a fixed number of places the values of a column have, for use in Python workers.

    A value that is not in the column can have the place of one that is.
    """

    def __init__(self, values: DataFrame, places: int = FILTER_PLACES):
        (name,) = values.columns
        # Numbered from 1, as the bitmap functions put 1 to 32,768 into bucket 1, and so on.
        place = F.pmod(F.col(name), F.lit(places)) + 1
        bits = values.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")
        )
        self.places = places
        self.rows = {row["bucket"]: zlib.compress(row["bits"], 1) for row in bits.toArrow().to_pylist()}

    def load(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that tells for an array of values whether each may be in the column."""
        bits = np.zeros(self.places // 8, np.uint8)
        for bucket, packed in self.rows.items():
            row = np.frombuffer(zlib.decompress(packed), np.uint8)
            bits[(bucket - 1) * len(row) : bucket * len(row)] = row

        def has(values: np.ndarray) -> np.ndarray:
            place = np.mod(values, self.places)
            return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1

        return has


def _grams_of(groups: DataFrame, only: PlaceFilter | None = None) -> DataFrame:
    """One row (``gram``, ``at``, ``n``, ``group``) per n-gram of each group's prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has = only.load() if only else None
        for batch in batches:
            prefixes = [np.frombuffer(p.as_buffer(), np.int64) for p in batch.column(2)]
            lengths = [len(p) for p in prefixes]
            grams = np.concatenate([*prefixes, np.zeros(0, np.int64)])
            rows = np.repeat(np.arange(len(lengths)), lengths)
            at = np.arange(len(grams)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            if has:
                kept = has(grams)
                grams, rows, at = grams[kept], rows[kept], at[kept]
            rows = pa.array(rows.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams), pa.array(at.astype(np.int32)), batch.column(1).take(rows), batch.column(0).take(rows)],
                ["gram", "at", "n", "group"],
            )

    return groups.select("group", "n", "prefix").mapInArrow(run, "gram long, at int, n long, group long")


def _sets_of(texts: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """The n-gram hashes of the documents in ``pairs``, and of a few others.

    A filter of fixed size picks the documents, so that texts stay out of shuffles.
    """
    needed = PlaceFilter(pairs.select(F.explode(F.array("a", "b")).alias("id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, has = WordHashes(), needed.load()
        for batch in small_batches(batches):
            batch = batch.filter(pa.array(has(batch.column(0).to_numpy(zero_copy_only=False))))
            grams = [gram_hashes(text, words, known).tobytes() for text in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary())], ["id", "grams"])

    return texts.where("id IS NOT NULL").mapInArrow(run, "id long, grams binary")


def _needed(n1: Column, n2: Column, percent: int) -> Column:
    """How many n-grams two sets must share."""
    return F.ceil(percent * (n1 + n2) / (100 + percent))


def _can_link(percent: int) -> Column:
    """Whether groups ``a`` and ``b`` that meet on an n-gram can overlap enough.

    If it is the first one they share, then both must have enough n-grams from there on. A
    pair that is similar meets on its first one too, so it passes at least once.
    """
    needed = _needed(F.col("a.n"), F.col("b.n"), percent)
    return (F.col("a.n") - F.col("a.at") >= needed) & (F.col("b.n") - F.col("b.at") >= needed)


def _may_be_similar(pairs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of documents whose sketches do not rule out that they are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differing = map(differing_bits, batch.column(3).to_pylist(), batch.column(4).to_pylist())
            # Similar sets with n n-grams between them differ in at most this share of n.
            kept = [(100 + percent) * d <= (100 - percent) * n for d, n in zip(differing, batch.column(2).to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    a, b = (found.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("sketch").alias(f"of_{s}")) for s in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", F.col("n_a") + F.col("n_b"), "of_a", "of_b")
    # An id that occurs on several rows has several sketches.
    return both.mapInArrow(run, "a long, b long").distinct()


def _similar(pairs: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """The pairs (``a``, ``b``) of documents whose sets are similar, by comparing them in full.

    The sets that are compared with one ``b`` meet in a task, so that each travels once. Where
    they are many, they are dealt over several tasks, each with its own copy of ``b``. Where
    each set has to go is written down first, so that Spark knows how small that table is and
    need not shuffle the sets to join them with it.
    """
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / SETS_AT_ONCE).alias("parts"))
    dealt = pairs.join(parts, "b").select("a", "b", F.pmod(F.xxhash64("a"), "parts").alias("part"))
    centres = dealt.select(F.col("b").alias("id"), "b", "part", F.lit(True).alias("centre")).distinct()
    dealt.select(F.col("a").alias("id"), "b", "part", F.lit(False).alias("centre")).union(centres).write.parquet(folder)
    places = pairs.sparkSession.read.parquet(folder)

    def compare(table: pa.Table) -> pa.Table:
        close = []
        held = [(i, np.frombuffer(g.as_buffer(), np.uint64), c.as_py())
                for i, g, c in zip(table["id"], table["grams"], table["centre"])]
        # An id that occurs on several rows has several sets.
        for centre in [grams for _, grams, is_centre in held if is_centre]:
            for i, grams, is_centre in held:
                if not is_centre:
                    merged = np.concatenate([centre, grams])
                    merged.sort(kind="stable")
                    shared = int((merged[1:] == merged[:-1]).sum())
                    if 100 * shared >= percent * (len(merged) - shared):
                        close.append(i.as_py())
        return pa.table({"a": pa.array(close, pa.int64()), "b": pa.array([table["b"][0].as_py()] * len(close), pa.int64())})

    return places.join(sets, "id").groupBy("b", "part").applyInArrow(compare, "a long, b long")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 90
) -> DataFrame:
    """The group of similar documents that every document is in.

    Two documents are linked if their sets of ``words``-word n-grams share at least ``percent``
    of their union. One row per input row: the id, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest id reachable over links, itself included. Null texts and
    texts without words have no n-grams and are linked with nothing. Ids are whole numbers.
    Rows that repeat an id are one document with several texts, and share its links. A row
    without an id links nothing and has a null ``component_id``.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "jaccard")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    found = keep(_prefixes(texts, words, percent, _count_grams(texts, words)), "prefixes")
    filled = found.where("n > 0 AND id IS NOT NULL")
    groups = keep(
        filled.groupBy("key").agg(F.min(F.struct("id", "n", "prefix")).alias("first"))
        .select("key", F.col("first.id").alias("group"), "first.n", "first.prefix"), "groups",
    )
    # Equal sets are linked without a look at their members: one stands for all.
    sets = filled.groupBy("digest").agg(F.min(F.struct("id", "key")).alias("first")).select("digest", "first.*")
    sets = keep(sets.join(groups.select("key", "group"), "key").select("digest", "id", "group"), "members")
    members = sets.select("group", "id").union(groups.select("group", F.col("group").alias("id"))).distinct()

    meeting = _grams_of(groups).groupBy("gram").count().where("count > 1").select("gram")
    grams = keep(_grams_of(groups, PlaceFilter(meeting, MEETING_PLACES)), "grams")
    place = F.struct("at", "n", "group")
    centres = grams.groupBy("gram").agg(F.min(place).alias("b"), F.count("*").alias("groups")).where("groups > 1")
    shared = keep(grams.join(centres, "gram").select("gram", place.alias("a"), "b"), "shared")
    first = (
        shared.where((F.col("a.group") != F.col("b.group")) & _can_link(percent))
        .select(F.col("a.group").alias("group"), F.col("b.group").alias("b")).distinct()
        .join(members, "group").select(F.col("id").alias("a"), "b")
        .union(members.where(F.col("group") != F.col("id")).select(F.col("id").alias("a"), F.col("group").alias("b")))
    )
    first = keep(_may_be_similar(first.distinct(), filled, percent), "first")
    first_sets = keep(_sets_of(texts, first, words), "first-sets")
    links = keep(_similar(first, first_sets, percent, f"{folder}/first-places"), "first-links")

    connected = connected_components(links).withColumnRenamed("node", "id")
    placed = keep(
        members.join(connected, "id", "left").select("group", "id", F.coalesce("component", "id").alias("component")),
        "placed",
    )
    shared = keep(_with_components(shared, placed), "shared-components")
    rest = keep(_may_be_similar(_not_connected(shared, placed, percent), filled, percent), "rest")
    rest_sets = keep(_sets_of(texts, rest, words), "rest-sets")
    links = links.union(keep(_similar(rest, rest_sets, percent, f"{folder}/rest-places"), "rest-links"))

    copies = filled.join(sets.select("digest", F.col("id").alias("low")), "digest").where("id != low")
    component = connected_components(links.union(copies.select("id", "low")))
    return (
        found.join(component, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    )


def _spread(placed: DataFrame) -> DataFrame:
    """The first and last component that members of each group are in."""
    return placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))


def _with_components(shared: DataFrame, placed: DataFrame) -> DataFrame:
    """Add the components of each group that has a shared n-gram, and of the n-gram's first group."""
    spread = _spread(placed)
    main = spread.select(F.col("group").alias("main"), F.col("low").alias("centre"))
    known = shared.select("gram", F.col("a.group").alias("group"), "a", F.col("b.group").alias("main"))
    return known.join(spread, "group").join(main, "main").select("gram", "a", "low", "high", "centre")


def _not_connected(known: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that could be similar and are in different components so far.

    Most n-grams are shared only within one component and drop out. On the others, the sets
    outside the component of the n-gram's first group meet all the rest.
    """
    spread = _spread(placed)
    outside = (F.col("low") != F.col("centre")) | (F.col("high") != F.col("centre"))
    open_grams = known.where(outside).select("gram").distinct()
    known = known.join(open_grams, "gram", "left_semi")
    one = known.where(outside).select("gram", "a", F.col("low").alias("low_a"), F.col("high").alias("high_a"))
    other = known.select("gram", F.col("a").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
    apart = (F.col("low_a") != F.col("high_b")) | (F.col("high_a") != F.col("low_b"))
    groups = (
        one.join(other, "gram").where((F.col("a.group") != F.col("b.group")) & apart & _can_link(percent))
        .select(F.least("a.group", "b.group").alias("group_a"), F.greatest("a.group", "b.group").alias("group_b"))
        .distinct()
        .union(spread.where("low != high").select(F.col("group").alias("group_a"), F.col("group").alias("group_b")))
    )
    side = {s: placed.select(F.col("group").alias(f"group_{s}"), F.col("id").alias(s), F.col("component").alias(f"in_{s}"))
            for s in "ab"}
    return (
        groups.join(side["a"], "group_a").join(side["b"], "group_b").where("in_a != in_b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
