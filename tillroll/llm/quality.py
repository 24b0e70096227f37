"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once per document. Its outcome is one bit beside the
measurements it rests on, so a new policy, or a report of what each rule costs, needs no
second look at the texts.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_column, texts_of

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = UPPER_CASE + UPPER_CASE.lower()

MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_letters", "n_capitals", "n_exclamations",
)

# Each rule names the condition under which a document fails it. Bits follow this
# order, so new rules go at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_capitals > n_letters",
    "exclamations": "5 * n_exclamations > n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

# Versions of the policy: a document is kept if it passes all rules named.
POLICIES = {
    "basic": ("too_few_words", "repeated_phrases"),
    "standard": tuple(RULES),
}


def measure(text: str) -> tuple[int, ...]:
    """The MEASUREMENTS of one text; words are split at ASCII white space."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(text.count(c) for c in WHITE_SPACE),
        sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        len(raw) - len(raw.translate(None, LETTERS)),
        len(raw) - len(raw.translate(None, UPPER_CASE)),
        text.count("!"),
    )


def quality_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column by the MEASUREMENTS and ``failures``, one bit per rule.

    All other columns pass through, except those with the names of new ones. A null or
    empty text has no words. Repeated rows stay.
    """
    def prepare():
        def run(column):
            rows = [measure(t) for t in texts_of(column)]
            return [pa.array(list(c), pa.int64()) for c in zip(*rows)] if rows else [
                pa.array([], pa.int64()) for _ in MEASUREMENTS
            ]
        return run

    clean = docs.drop(*(name for name in (*MEASUREMENTS, "failures") if name != text_col))
    measured = map_column(clean, text_col, prepare, ", ".join(f"{m} long" for m in MEASUREMENTS))
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def policy_mask(policy: str) -> int:
    """The failure bits that a policy looks at."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row passes all rules of a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs, from the failure bits alone.

    One row per rule: ``rule``, ``failed`` documents, and ``failed_alone``, those that the
    policy would keep without this rule.
    """
    mask, seen = policy_mask(policy), F.col("failures").bitwiseAND(F.lit(policy_mask(policy)))
    bits = {rule: 1 << i for i, rule in enumerate(RULES) if mask >> i & 1}
    totals = ledger.groupBy(seen.alias("seen")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(b).alias("bit")) for r, b in bits.items()])
    return (
        totals.select(F.inline(rules), "seen", "n")
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(F.expr("seen & bit != 0"), F.col("n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.expr("seen = bit"), F.col("n"))), F.lit(0)).alias("failed_alone"),
        )
    )


def keep_good(docs: DataFrame, policy: str = "standard", text_col: str = "text") -> DataFrame:
    """The documents that pass a policy, unchanged."""
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(f"`{text_col}`").alias("text")
    )
    return quality_ledger(rows).where(passes(policy)).select("document.*")
