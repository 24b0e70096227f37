"""Exact duplicate documents, found by ever finer keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import free_name
from tillroll.session import new_run_dir

PREFIX_CHARS = 256
# A filter holds this many bits, in words of 64: at most a million rows to broadcast.
FILTER_BITS = 1 << 26


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def write_filter(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Write down a filter of fixed size over the values of ``key``, which are whole numbers."""
    bits = rows.select(F.pmod(F.col(key), F.lit(FILTER_BITS)).alias("bit"))
    bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")
    ).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _repeated(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Write down a filter over the values of ``key`` that several rows have."""
    return write_filter(rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1"), key, path)


def may_have(rows: DataFrame, key: str, held: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: false only if the filter ``held`` was made without this value of ``key``."""
    word, bits = free_name(rows, "_word"), free_name(rows, "_bits")
    bit = F.pmod(F.col(key), F.lit(FILTER_BITS))
    joined = rows.withColumn(word, F.shiftright(bit, 6)).join(
        F.broadcast(held.toDF(word, bits)), word, "left"
    )
    hit = F.coalesce(F.getbit(F.col(bits), bit.bitwiseAND(F.lit(63)).cast("int")), F.lit(0)) == 1
    return joined.withColumn(flag, hit).drop(word, bits)


def _with_full_hash(docs: DataFrame, text_col: str, folder: str, full: str, head: str) -> DataFrame:
    """Add ``head``, a hash of length and beginning, and ``full``, a hash of the whole text.

    Rows are grouped by length first. Those that share it are grouped by the hash of their
    beginning, and only those that share this as well are hashed in full; ``full`` is null for
    the others. Which groups hold several rows is known from filters of fixed size. A full filter
    lets more rows be hashed, but never changes what is equal.
    """
    plain, size, flag = (free_name(docs, n) for n in ("_plain", "_size", "_flag"))
    sized = docs.withColumn(plain, squeezed(F.col(f"`{text_col}`"))).withColumn(size, F.xxhash64(F.length(plain)))
    first = F.xxhash64(F.length(plain), F.substring(plain, 1, PREFIX_CHARS))
    lengths = _repeated(sized.select(size), size, f"{folder}/lengths")
    same_length = may_have(sized.select(size, plain), size, lengths, flag).where(flag)
    heads = _repeated(same_length.select(first.alias(head)), head, f"{folder}/heads")
    found = may_have(sized.withColumn(head, first), head, heads, flag)
    return found.withColumn(full, F.when(F.col(flag), F.sha2(plain, 256))).drop(plain, size, flag)


def _rank(id_col: str, text_col: str) -> Column:
    """Least for the row that stays: most characters, then smallest id, ids before null."""
    row_id = F.col(f"`{id_col}`")
    characters = F.length(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    return F.struct((-characters).alias("chars"), row_id.isNull().alias("no_id"), row_id.alias("id"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are equal if they are identical without white space. Of equal texts the one
    with the most characters stays, then the one with the smallest id (ids before null).
    Rows that repeat an id and a text cannot be told apart and share ``kept``;
    ``drop_copies`` leaves one of them. Input columns with these three names are replaced.

    Groups are aggregated before the shuffle and written down, so that their join is planned
    by their true size. Leave the text out of what you select, and it is not shuffled.
    """
    spark, docs = docs.sparkSession, docs.drop("keep_id", "group_size", "kept")
    folder = new_run_dir(spark, "exact-copies")
    head, full, rank, best = (free_name(docs, n) for n in ("_head", "_full", "_rank", "_best"))
    hashed = _with_full_hash(docs, text_col, folder, full, head).withColumn(rank, _rank(id_col, text_col))
    (
        hashed.where(F.col(full).isNotNull())
        .groupBy(full).agg(F.min(rank).alias(best), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .write.parquet(f"{folder}/groups")
    )
    # Rows that are alone are spread by a key that no group has.
    spread = hashed.withColumn(full, F.coalesce(full, F.col(head).cast("string")))
    marked = spread.join(spark.read.parquet(f"{folder}/groups"), full, "left")
    single = F.col("group_size").isNull()
    return marked.select(
        *[F.col(f"`{name}`") for name in docs.columns],
        F.when(single, F.col(f"`{id_col}`")).otherwise(F.col(best)["id"]).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (single | F.col(rank).eqNullSafe(F.col(best))).alias("kept"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``.

    The row that ``mark_copies`` keeps stays. Rows without a possible partner pass straight
    through. Of the others, each task sends on at most one row for each text.
    """
    # Under numbers for names, no column can clash with the keys.
    names = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    numbered = docs.toDF(*names.values())
    folder = new_run_dir(docs.sparkSession, "exact-copies")
    hashed = _with_full_hash(numbered, names[text_col], folder, "full", "head")
    best = F.min_by(F.struct(*names.values()), _rank(names[id_col], names[text_col])).alias("row")
    alone = hashed.where("full is null").select(*names.values())
    shared = hashed.where("full is not null").groupBy("full").agg(best).select("row.*")
    return alone.union(shared).toDF(*docs.columns)
