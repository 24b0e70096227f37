"""Runnable jobs over a data folder with the tables ``documents``, ``labels`` and ``pages``.

Every job takes the session and the folder, works on whole tables, and returns one row
per document, page or piece. Texts are replaced by digests where a caller would
otherwise have to move them again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    article, bpe, credentials, exact_copies, jaccard, lexical, merkle, packing, quality, repeats, toxicity, url_rules,
)
from tillroll.llm.near_copies import near_copies

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048
URL_RULES = """
allow org/
block example.org/es/
block example.org/en/1
allow com/fr/
block com/de/
"""


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    found = near_copies(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.digest_tokens(docs, tokenizer_file())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return toxicity.train(docs, labels, ~held_out).score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every document, among those with equal text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(exact_copies.squeezed(F.col("text")), 256)
    return exact_copies.mark_copies(docs.withColumn("text_sha256", digest)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    ledger = quality.quality_ledger(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("basic")).alias("base_failed"), quality.passes("standard").alias("kept"), "failures",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    sizes = F.transform("removed", lambda s: s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes",
        F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return article.extract_articles(pages).withColumn("n_chars", F.length("text").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    docs = _table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT, SEQUENCE_TOKENS, checksums=True)
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict for the address of every page."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), url_rules.parse_rules(URL_RULES))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document, as counts, positions and a digest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = credentials.find_credentials(docs).select("doc_id", "spans")
    strong = F.filter("spans", lambda s: s["rank"] < len(credentials.STRONG))

    def count(kind: str):
        rank = credentials.KINDS.index(kind)
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in credentials.STRONG],
        F.sha2(credentials.listed(strong), 256).alias("base_sha256"),
        credentials.listed(F.col("spans")).alias("spans"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle digests of every document, and a trial of them: half of the documents are checked
    with their line breaks deleted, which must show wherever there were any."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    without_breaks = [F.col(name) for name in fields[:-1]] + [F.translate("text", "\n", "")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, merkle.record_digest(*without_breaks))
    docs = _table(spark, data_dir, "documents").withColumn("altered", altered)
    found = merkle.manifest(docs, fields, "source", "doc_id", also=["altered"])
    checked = merkle.check_rows(found.withColumn("now", F.coalesce("altered", "leaf")), "now")
    shown = {name: F.lower(F.hex(name)).alias(name) for name in ("leaf", "subroot", "root", "folded_root")}
    proof = F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256")
    return checked.select(
        "doc_id", shown["leaf"], shown["subroot"], shown["root"], proof, shown["folded_root"],
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return lexical.best_documents(_table(spark, data_dir, "benchmark"), _table(spark, data_dir, "documents"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of documents with nearly the same three-word sequences, for every document."""
    return jaccard.similar_documents(_table(spark, data_dir, "documents"))
