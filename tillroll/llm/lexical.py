"""Ranked lexical search: the documents that score highest for each item of a query set.

The index is parted by term. Its owners are ordered from rare to common terms, and the work
passes through them in stages. A bundle of items brings the scores its documents have so far,
as a sparse list, each owner adds what its terms contribute, and after the last one the best
documents are selected. All scores are integers, so their sum does not depend on the order.

Documents are searched in slices, each with its own bundles, and items in blocks, so that no
task holds a whole list of a common term or the scores of all items.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.batches import small_batches, texts_of
from tillroll.session import new_run_dir

# Owners by the share of documents that hold a term: the first has all terms up to one in a
# thousand documents, the last those in more than one of fifty.
OWNERS = (0.001, 0.02, 1.0)
# Places in the filter that tells which terms occur in items. Its size is fixed.
FILTER_PLACES = 1 << 20
ITEMS_AT_ONCE = 512
# A task holds the postings of one slice, and later the scores that its documents have for a block of items.
DOCUMENTS_PER_SLICE = 2048
# Terms of which a task remembers whether items have them.
KNOWN_TERMS = 1 << 17

# ASCII letters and digits and all characters beyond ASCII make terms; A-Z are lower-cased.
_TERM_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()
)


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _place(term: bytes) -> int:
    """A term's place in the filter."""
    return int.from_bytes(term[:4], "little") * 2654435761 + int.from_bytes(term[-8:], "little") * 40503 + len(term)


def _item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row (``item``, ``term``, ``times``) per term of each item."""
    item = items.select(F.col(f"`{id_col}`").alias("item"), F.col(f"`{text_col}`").alias("text"))
    schema = StructType([item.schema["item"]]).add("term", "binary").add("times", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(terms_of(text)) for text in texts_of(batch.column(1))]
            rows = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
            terms, times = [t for c in counts for t in c], [n for c in counts for n in c.values()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(terms, pa.binary()), pa.array(times, pa.int64())],
                schema.names,
            )

    return item.mapInArrow(run, schema)


def _term_filter(terms: DataFrame) -> np.ndarray:
    """Which places of the filter the terms of ``terms`` have. Only distinct places reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FILTER_PLACES, bool)
        for batch in batches:
            seen[[_place(term) % FILTER_PLACES for term in batch.column(0).to_pylist()]] = True
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen))], ["place"])

    places = terms.select("term").mapInArrow(run, "place long").distinct().toArrow()
    wanted = np.zeros(FILTER_PLACES, bool)
    wanted[places.column(0).to_numpy()] = True
    return wanted


def _postings(docs: DataFrame, id_col: str, text_col: str, wanted: np.ndarray) -> DataFrame:
    """The documents in slices, and for each slice where the wanted terms occur.

    A slice is a small batch of documents, ascending by id. It has a row without ``term``,
    whose ``docs`` are the ids and ``sizes`` the numbers of terms. For each term it has a row with
    the ``places`` of its documents in the slice, its ``times`` in each, and their ``sizes``.
    """
    packed = np.packbits(wanted)
    slim = docs.select(
        F.spark_partition_id().alias("part"), F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{text_col}`").alias("text"),
    )
    fields = "part int, slice int, term binary, docs array<long>, places array<int>, times array<int>, sizes array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).astype(bool)
        known: dict[bytes, bool] = {}
        for number, batch in enumerate(small_batches(batches, DOCUMENTS_PER_SLICE)):
            batch = batch.sort_by("id")
            found: dict[bytes, tuple[array, array, array]] = defaultdict(lambda: (array("i"), array("i"), array("q")))
            sizes = array("q")
            for place, text in enumerate(batch.column(2)):
                terms = terms_of(text.as_py() or "")
                sizes.append(len(terms))
                for term, times in Counter(terms).items():
                    use = known.get(term)
                    if use is None:
                        if len(known) > KNOWN_TERMS:
                            known.clear()
                        use = known[term] = bool(wanted[_place(term) % FILTER_PLACES])
                    if use:
                        for values, value in zip(found[term], (place, times, len(terms))):
                            values.append(value)
            part, rows = batch.column(0)[0].as_py(), len(found)
            places, times, lengths = zip(*found.values()) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                pa.array([part] * (rows + 1), pa.int32()), pa.array([number] * (rows + 1), pa.int32()),
                pa.array([None, *found], pa.binary()),
                pa.array([batch.column(1).to_pylist()] + [None] * rows, pa.list_(pa.int64())),
                pa.array([None, *map(np.asarray, places)], pa.list_(pa.int32())),
                pa.array([None, *map(np.asarray, times)], pa.list_(pa.int32())),
                pa.array([np.asarray(sizes), *map(np.asarray, lengths)], pa.list_(pa.int64())),
            ], ["part", "slice", "term", "docs", "places", "times", "sizes"])

    return slim.mapInArrow(run, fields)


def _add_contributions(best: int | None):
    """A stage's work for one slice and block of items: add an owner's contributions to their scores.

    Returns the scores that are above zero or, with ``best``, only each item's highest ones.
    """

    def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        scores: dict[int, np.ndarray] = {}
        width = 1 + max(
            (int(places.values.to_numpy().max(initial=-1)) for table in (bundles, postings)
             for places in table["places"].chunks), default=-1,
        )

        def of(item: int) -> np.ndarray:
            if item not in scores:
                scores[item] = np.zeros(width, np.int64)
            return scores[item]

        for item, places, score in zip(*(bundles[name] for name in ("item", "places", "scores"))):
            of(item.as_py())[places.values.to_numpy()] += score.values.to_numpy()
        for places, gains, items, times in zip(*(postings[name] for name in ("places", "gains", "items", "times"))):
            places, gains = places.values.to_numpy(), gains.values.to_numpy()
            for item, n in zip(items.as_py(), times.as_py()):
                of(item)[places] += n * gains
        kept = {}
        for item, score in scores.items():
            places = np.flatnonzero(score)
            if best is not None:
                places = places[np.argsort(-score[places], kind="stable")[:best]]
            kept[item] = (places.astype(np.int32), score[places])
        first = (postings if len(postings) else bundles).select(["part", "slice", "block"]).slice(0, 1).to_pylist()[0]
        return pa.table({
            **{name: pa.array([value] * len(kept), pa.int32()) for name, value in first.items()},
            "item": pa.array(list(kept), pa.int64()),
            "places": pa.array([places for places, _ in kept.values()], pa.list_(pa.int32())),
            "scores": pa.array([score for _, score in kept.values()], pa.list_(pa.int64())),
        })

    return run


def _gain(weight: Column, documents: int, terms: int) -> Column:
    """What one occurrence of a term in an item adds to each document of its postings."""
    length = F.col("sizes")

    def of(times: Column, size: Column) -> Column:
        norm = F.lit(25).cast("long") + F.call_function("div", 75 * size * F.lit(documents).cast("long"), F.lit(terms))
        return weight * F.call_function("div", F.lit(1_000_000_000) * times, 1000 * times + 8 * norm)

    return F.zip_with(F.transform("times", lambda n: n.cast("long")), length, of)


def best_documents(
    items: DataFrame, docs: DataFrame, best: int = 10,
    item_col: str = "item_id", id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The ``best`` highest-scoring documents of each item: item id, ``rank``, document id, ``score``.

    Terms are runs of letters and digits, with all characters beyond ASCII as letters and A-Z
    lower-cased. Rare terms weigh more, repeats in a document add ever less, and long documents
    less than short ones. Terms repeated in an item count each time. Equal scores are ranked by
    ascending document id. Ids are whole numbers.

    Items and documents without terms (null and empty texts too) are never in the result, and
    neither are documents with score 0. Rows that repeat an item id count as one item with all
    their terms; rows that repeat a document id are documents of their own.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "lexical")
    _item_terms(items, item_col, text_col).groupBy("item", "term").agg(F.sum("times").alias("times")).write.parquet(
        f"{folder}/items"
    )
    wanted = spark.read.parquet(f"{folder}/items")
    _postings(docs, id_col, text_col, _term_filter(wanted)).write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")
    slices = postings.where("term IS NULL")
    sizes = F.col("sizes")
    total = slices.agg(
        F.sum(F.size(F.filter(sizes, lambda n: n > 0))), F.sum(F.aggregate(sizes, F.lit(0).cast("long"), lambda a, n: a + n))
    ).first()
    documents, terms = total[0] or 0, total[1] or 0

    holding = postings.where("term IS NOT NULL").groupBy("term").agg(F.sum(F.size("places")).alias("holding"))
    blocks = -(-wanted.select("item").distinct().count() // ITEMS_AT_ONCE)
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("holding") + 1)))
    users = (
        wanted.join(holding, "term")
        .withColumn("block", F.pmod(F.xxhash64("item"), F.lit(max(blocks, 1))).cast("int"))
        .groupBy("term", "block", "holding")
        .agg(F.collect_list(F.struct("item", "times")).alias("users"))
        .select("term", "block", "holding", weight.alias("weight"), F.col("users.item").alias("items"),
                F.col("users.times").alias("item_times"))
    )
    users.write.parquet(f"{folder}/users")
    users = spark.read.parquet(f"{folder}/users")

    keys = ["part", "slice", "block"]
    fields = "part int, slice int, block int, item long, places array<int>, scores array<long>"
    bundles, floor = spark.createDataFrame([], fields), 0.0
    for stage, share in enumerate(OWNERS):
        owned = users.where((F.col("holding") > floor * documents) & (F.col("holding") <= share * documents))
        owner = postings.join(owned, "term").select(
            *keys, "places", _gain(F.col("weight"), documents, terms).alias("gains"), "items",
            F.col("item_times").alias("times"),
        )
        last = stage == len(OWNERS) - 1
        bundles.groupBy(*keys).cogroup(owner.groupBy(*keys)).applyInArrow(
            _add_contributions(best if last else None), fields
        ).write.parquet(f"{folder}/stage-{stage}")
        bundles, floor = spark.read.parquet(f"{folder}/stage-{stage}"), share

    found = bundles.select("part", "slice", "item", F.explode(F.arrays_zip("places", "scores")).alias("hit"))
    named = found.join(slices.select("part", "slice", "docs"), ["part", "slice"]).select(
        F.col("item").alias(item_col), F.element_at("docs", F.col("hit.places") + 1).alias(id_col),
        F.col("hit.scores").alias("score"),
    )
    order = Window.partitionBy(item_col).orderBy(F.desc("score"), F.asc(id_col))
    return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        item_col, "rank", id_col, "score"
    )
