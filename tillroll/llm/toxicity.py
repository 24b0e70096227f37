"""Toxicity scores from gradient-boosted trees over a few dense features.

The word list is learned from labelled documents, so it follows the languages at hand. A
document that helped to choose the words would make them look better than they are, so
the trees see each half of the documents through the words of the other half.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import map_column, texts_of
from tillroll.llm.exact_copies import may_have, write_filter
from tillroll.session import new_run_dir

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself ya u du dich dir dein deine deinen euch ihr sie tu te toi ton ta tes "
    "vous votre vos tú ti tus usted ustedes vosotros".split()
)
# Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("@$013457!|", "asoieastil")
EDGES = "".join(chr(c) for c in range(33, 48)) + ":;<=>?[]^_`{}~«»“”„’"
SPELLED = re.compile(r"\b(?:\w[.\-_* ]){3,}\w\b")
NEAR_WORDS = 6

FEATURES = (
    "hit_count", "hit_density", "weight_density", "strongest", "near_second_person",
    "capitals", "punctuation", "exclamations", "disguised", "spelled_out",
)
# Documents that the trees learn from at most; the word list is learned from all.
MAX_LABELLED = 200_000
MAX_TERMS = 5_000


def terms_of(word: str) -> list[str]:
    """The forms under which a word is looked up: itself and its beginnings."""
    return [word + "$", *(word[:n] for n in (4, 5, 6) if len(word) >= n)]


def plain(word: str) -> tuple[str, bool]:
    """A lower-case word without disguise, and whether it had one."""
    word = word.strip(EDGES)
    if word.isalpha() or not any(c.isalpha() for c in word):
        return word, False
    shown = word.translate(DISGUISES).replace("*", "").replace(".", "").replace("-", "")
    return shown, shown != word and shown.isalpha()


class FeatureReader:
    """Turns texts into FEATURES, given the weight of each listed term."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.known: dict[str, tuple[float, bool, bool]] = {}

    def _look_up(self, raw: str) -> tuple[float, bool, bool]:
        word, disguised = plain(raw)
        weight = max((self.weights.get(t, 0.0) for t in terms_of(word)), default=0.0)
        if len(self.known) > 500_000:
            self.known = {}
        self.known[raw] = found = (weight, disguised and weight > 0, word in SECOND_PERSON)
        return found

    def read(self, text: str) -> tuple[float, ...]:
        words, known = text.lower().split(), self.known
        found = [known.get(w) or self._look_up(w) for w in words]
        hits = [i for i, (weight, _, _) in enumerate(found) if weight]
        weights = [found[i][0] for i in hits]
        close = sum(any(f[2] for f in found[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
        n, size = max(len(words), 1), max(len(text), 1)
        raw = text.encode("utf-8", "surrogatepass")
        return (
            float(len(hits)), len(hits) / n, sum(weights) / n, max(weights, default=0.0), close / n,
            (len(raw) - len(raw.translate(None, bytes(range(65, 91))))) / size,
            (len(raw) - len(raw.translate(None, bytes(range(33, 48))))) / size,
            text.count("!") / n,
            sum(found[i][1] for i in hits) / n,
            len(SPELLED.findall(text)) / n if hits else 0.0,
        )


def count_terms(labelled: DataFrame) -> DataFrame:
    """In how many documents each term occurs, by ``half`` and ``label``."""
    def prepare():
        def run(column):
            terms = [sorted({t for w in set(x.lower().split()) for t in terms_of(plain(w)[0])})
                     for x in texts_of(column)]
            return [pa.array(terms, pa.list_(pa.string()))]
        return run

    return (
        map_column(labelled.select("half", "label", "text"), "text", prepare, "terms array<string>")
        .select("half", "label", F.explode("terms").alias("term"))
        .groupBy("half", "label", "term").agg(F.count("*").alias("n"))
    )


def choose_terms(
    terms: DataFrame, labelled: DataFrame, halves: list[int], min_docs: int = 5, min_weight: float = 2.0
) -> dict[str, float]:
    """Terms that are much more frequent in documents with label 1, and their log odds.

    Only the counts of the given halves are used. At most MAX_TERMS terms come back: those
    whose log odds, summed over the documents with label 1 that hold them, are highest. A
    common word thus comes before a rare one that happens to occur in no other document.
    """
    used = F.col("half").isin(halves)
    totals = labelled.where(used).agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    ones, zeros = totals[0], totals[1] - totals[0]
    weight = F.log((F.col("ones") + 0.5) / (ones + 1)) - F.log((F.col("zeros") + 0.5) / (zeros + 1))
    rows = (
        terms.where(used).groupBy("term")
        .agg(F.sum(F.col("n") * F.col("label")).alias("ones"), F.sum(F.col("n") * (1 - F.col("label"))).alias("zeros"))
        .where(F.col("ones") >= min_docs)
        .select("term", "ones", weight.alias("weight"))
        .where(F.col("weight") >= min_weight)
        .orderBy(F.desc(F.col("ones") * F.col("weight")), "term").limit(MAX_TERMS).collect()
    )
    return {row.term: row.weight for row in rows}


def add_features(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Replace ``text`` by FEATURES; other columns pass through."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def prepare():
        reader = FeatureReader(shared.value)

        def run(column):
            rows = [reader.read(t) for t in texts_of(column)]
            return [pa.array([r[i] for r in rows], pa.float64()) for i in range(len(FEATURES))]
        return run

    return map_column(docs, "text", prepare, ", ".join(f"{f} double" for f in FEATURES))


@dataclass
class ToxicityModel:
    """The learned terms, trees and calibration; trees are missing if labels never differ."""
    weights: dict[str, float]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """The id and ``score`` (0 to 1) of every row.

        Null and empty texts have all features zero and get the score of such a text.
        Repeated rows get equal scores. Other columns are ignored.
        """
        slim = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
        if self.trees is None:
            return slim.select(F.col("id").alias(id_col), F.lit(self.base_rate).alias("score"))
        raw = _raw_scores(self.trees, add_features(slim, self.weights))
        if self.calibration is not None:
            raw = self.calibration.transform(raw).withColumn("raw", F.col("calibrated"))
        return raw.select(F.col("id").alias(id_col), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "raw")).alias("score"))


def _raw_scores(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    scored = trees.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features))
    return scored.select("id", *[c for c in ("label",) if c in features.columns],
                         vector_to_array("probability")[1].alias("raw"))


def _add_labels(docs: DataFrame, marked: DataFrame, path: str) -> DataFrame:
    """Join documents (``id``, ``text``) with their labels (``id``, ``label``).

    A filter of fixed size, written to ``path``, drops nearly all documents without a label
    beforehand, so that the join does not shuffle their texts.
    """
    # Equal numbers of different types have different hashes.
    kind = docs.select("id").union(marked.select("id")).schema["id"].dataType
    key = F.xxhash64(F.col("id").cast(kind))
    held = write_filter(marked.select(key.alias("key")), "key", path)
    return may_have(docs.withColumn("key", key), "key", held, "flag").where("flag").drop("key", "flag").join(marked, "id")


def train(
    docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id",
    text_col: str = "text", label_col: str = "toxic", max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """Learn from labelled documents for whose id ``usable`` holds.

    The word list counts every distinct text once. For the trees, documents beyond
    ``max_labelled`` are thinned by a hash of their id, so the same ones are chosen in
    every run. Labels that are null or not 0 or 1 are ignored. Eight tenths of the texts
    grow the trees and two tenths calibrate them; copies of a text stay together.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "toxicity")
    marked = (
        labels.where(F.col(label_col).isin(0, 1) & usable)
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    )
    total = marked.count()
    share = min(1.0, max_labelled / max(total, 1))
    slot = F.pmod(F.xxhash64(F.col("id"), F.lit("part")), F.lit(1_000_000))
    slim = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    (
        _add_labels(slim, marked, f"{folder}/filter")
        .withColumn("chosen", slot < int(share * 1_000_000))
        .withColumn("text_hash", F.xxhash64("text"))
        .withColumn("tenth", F.pmod(F.xxhash64(F.col("text_hash"), F.lit("tenth")), F.lit(10)))
        .withColumn("half", F.col("tenth") % 2)
        .withColumn("row", F.monotonically_increasing_id())
        .write.parquet(f"{folder}/labelled")
    )
    labelled = spark.read.parquet(f"{folder}/labelled")
    rate = labelled.agg(F.avg("label")).first()[0] or 0.0
    # Only the rows' numbers are sorted, so that texts need not move.
    same_text = Window.partitionBy("text_hash").orderBy(F.desc("label"), "row")
    (
        labelled.select("row", "text_hash", "label").withColumn("place", F.row_number().over(same_text))
        .where("place > 1").select("row").write.parquet(f"{folder}/copies")
    )
    distinct = labelled.join(spark.read.parquet(f"{folder}/copies"), "row", "left_anti")
    count_terms(distinct).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    learning = labelled.where("chosen").select("id", "text", "label", "tenth", "half")
    crossed = [
        add_features(learning.where(F.col("half") == half), choose_terms(terms, distinct, [1 - half]))
        for half in (0, 1)
    ]
    crossed[0].union(crossed[1]).write.parquet(f"{folder}/features")
    features, weights = spark.read.parquet(f"{folder}/features"), choose_terms(terms, distinct, [0, 1])
    growing = features.where("tenth < 8")
    if growing.select("label").distinct().count() < 2:
        return ToxicityModel(weights, rate)
    trees = GBTClassifier(
        labelCol="label", featuresCol="features", maxIter=15, maxDepth=3, seed=1,
    ).fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(growing))
    held = _raw_scores(trees, features.where("tenth >= 8"))
    if held.select("label").distinct().count() < 2:
        return ToxicityModel(weights, rate, trees)
    calibration = IsotonicRegression(
        featuresCol="raw", labelCol="label", predictionCol="calibrated"
    ).fit(held)
    return ToxicityModel(weights, rate, trees, calibration)
