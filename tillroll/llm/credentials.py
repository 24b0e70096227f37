"""Find leaked credentials in texts, with Spark's own functions only.

Some parts give themselves away: a value assigned to a telling name, an access
identifier with its fixed prefix, a long hexadecimal string. Others are weak on their
own, such as a bare 40-character key or the address of a service. Weak parts are
reported only where the parts that complete them lie in the same scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import free_name

ASSIGNED_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGNED_VALUE = r"[A-Za-z0-9+/_.=-]"

# Kinds of parts in the order of their listing: pattern, and the pattern that a match
# must also fit, so that a match too short to count still uses up its characters.
STRONG = {
    "assign": (f"{ASSIGNED_NAME}{ASSIGNED_VALUE}+", f"^{ASSIGNED_NAME}{ASSIGNED_VALUE}{{6,}}$"),
    "access": (r"AKIA[A-Z0-9]+", r"^.{20,}$"),
    "hex": (r"[0-9a-f]{24,}", None),
}
WEAK = {
    "secret": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", None),
    "endpoint": (r"""https?://[^\s"'<>]+""", None),
}
KINDS = (*STRONG, *WEAK)

# Characters between two parts that still belong to one credential.
SCOPE = 400
MASK = "[credential]"
SPAN = "struct<start:int,rank:int,end:int>"


def _found(text: Column, kind: str) -> Column:
    """All matches of one kind as spans, leftmost first and without overlap.

    The text between the matches and the matches themselves alternate, so that adding
    up their lengths gives every position.
    """
    pattern, needed = (STRONG | WEAK)[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), matches.alias("match")
    )
    nothing = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        counts = pair["match"].isNotNull()
        if needed:
            counts = counts & pair["match"].rlike(needed)
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(counts, F.concat(state["spans"], F.array(span).cast(f"array<{SPAN}>")))
            .otherwise(state["spans"]).alias("spans"),
        )

    first = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, first, step, lambda s: s["spans"])).otherwise(nothing)


def _near(a: Column, b: Column) -> Column:
    return (a["start"] <= b["end"] + SCOPE) & (b["start"] <= a["end"] + SCOPE)


def _linked(parts: dict[str, Column]) -> Column:
    """The weak parts whose complementary parts lie in the same scope.

    A bare key needs an access identifier; an address needs an access identifier and
    a value that could open it. A key that a strong part already covers is left out.
    """
    values = F.concat(parts["assign"], parts["secret"])
    strong = F.concat(parts["assign"], parts["hex"])
    keys = F.filter(parts["secret"], lambda s: F.exists(parts["access"], lambda a: _near(a, s)) & ~F.exists(
        strong, lambda t: (t["start"] <= s["start"]) & (s["end"] <= t["end"])))
    addresses = F.filter(parts["endpoint"], lambda e: F.exists(parts["access"], lambda a: _near(a, e))
                         & F.exists(values, lambda v: _near(v, e)))
    return F.concat(keys, addresses)


def find_credentials(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add an array of all credential spans, ordered by start and then by kind.

    A span has ``start``, ``end`` (code points, end exclusive) and ``rank``, its kind's
    place in ``KINDS``. Null and empty texts have none. Rows are independent of each
    other, so nothing is shuffled and repeated rows get equal spans. An input column
    named like the new one is replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    parts = free_name(docs, "_parts")
    found = docs.withColumn(parts, F.struct(*[_found(text, kind).alias(kind) for kind in KINDS]))
    columns = {kind: F.col(parts)[kind] for kind in KINDS}
    strong = F.concat(*[columns[kind] for kind in STRONG])
    return found.withColumn(spans_col, F.array_sort(F.concat(strong, _linked(columns)))).drop(parts)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by MASK; overlapping spans share one."""
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], MASK).otherwise("")
        return F.struct(
            F.concat(state["out"], gap, mark).alias("out"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    first = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    rest = F.lit((1 << 31) - 1)
    return F.when(F.size(spans) > 0, F.aggregate(
        spans, first, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, rest)))).otherwise(text)


def mask_credentials(docs: DataFrame, text_col: str = "text", size_col: str = "n_chars") -> DataFrame:
    """The documents with credentials masked, and the text's size adjusted if it is a column."""
    spans = free_name(docs, "_spans")
    found, text = find_credentials(docs, text_col, spans), F.col(f"`{text_col}`")
    hit, cleaned = F.size(spans) > 0, masked(text, F.col(spans))
    changed = {text_col: cleaned, size_col: F.when(hit, F.length(cleaned)).otherwise(F.col(f"`{size_col}`"))} \
        if size_col in docs.columns else {text_col: cleaned}
    return found.select(*[
        changed.get(c, F.col(f"`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns
    ])
