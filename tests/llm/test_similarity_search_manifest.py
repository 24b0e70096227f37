"""The similarity join, lexical search and Merkle manifest against brute force, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import jaccard, lexical, merkle

SCHEMA = "doc_id long, text string, source string, id string, n string, tree string, component string"


@pytest.fixture(scope="module")
def rows():
    """Families of near copies at many distances, equal texts, nulls, and very short and long texts."""
    rng = random.Random(11)
    words = [rng.choice(["ba", "co", "Di", "é", "fu7"]) * rng.randint(1, 3) + rng.choice("xyz") for _ in range(300)]
    texts = [None, "", " \t\n", "one", "One", "one two", "two one", "a b c", "A  b\nc", "--- ***", "one. two, ONE!"]
    for size in (40, 90, 300):
        base = [rng.choice(words) for _ in range(size)]
        for _ in range(60):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 8])):
                copy[rng.randrange(size)] = f"new{rng.randrange(40)}"
            texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(words) for _ in range(20_000))] * 2
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(3, 60))) for _ in range(100)]
    sources = [None, "", "hot", "hot", "hot", "é", "z"]
    return [(i * 7 % 1009, t, rng.choice(sources), "x", "y", None, "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _grams(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _smallest_reachable(ids, linked):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("percent", [90, 60])
def test_similar_documents_match_all_pairs(docs, rows, percent):
    sets = {row[0]: _grams(row[1]) for row in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = _smallest_reachable(sets, linked)
    assert 20 < len(set(expected.values())) < len(sets) - 20
    found = jaccard.similar_documents(docs, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), expected[i]) for i in sets
    }


def test_similar_documents_with_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "e f g h"), (2, "e f g h"), (3, "e f g h"), (None, "a b c d"), (4, None)]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter(
        [(1, 1), (2, 1), (2, 1), (2, 1), (3, 1), (None, None), (4, 4)]
    )


def test_texts_that_only_share_a_few_rare_words_are_not_compared_in_full(spark, monkeypatch):
    compared, similar = [], jaccard._similar
    monkeypatch.setattr(jaccard, "_similar", lambda pairs, *rest: compared.extend(pairs.collect()) or similar(pairs, *rest))
    own = [" ".join(f"w{i}x{j}" for j in range(100)) for i in range(3)]
    # Counted more often than the shared words, so that those come first in the order.
    fillers = [f"{own[i]} {' '.join(f'f{i}x{k}x{j}' for j in range(300))}" for i in range(2) for k in range(5)]
    texts = [f"{own[0]} rare words here", f"{own[1]} rare words here", own[2], f"{own[2]} more", *fillers]
    found = jaccard.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(len(texts))} | {3: 2}
    assert {frozenset(pair) for pair in compared} == {frozenset((2, 3))}


def test_sketches_never_differ_in_more_bits_than_sets_in_members():
    rng = np.random.default_rng(5)
    for size in (0, 1, 63, 64, 500, 1023, 1024, 3000):
        for other in (0, 1, size // 10, size):
            a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            b = np.unique(np.concatenate([a[other // 2:], rng.integers(0, 1 << 63, other).astype(np.uint64)]))
            bits = jaccard.differing_bits(jaccard.sketch(a), jaccard.sketch(b))
            assert bits <= len(np.setxor1d(a, b)) and (other or bits == 0)


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_best_documents_match_scoring_every_document(spark, docs, rows):
    items = [(1, rows[20][1]), (2, "one"), (3, None), (4, "nowhere"), (5, "two two TWO one"), (6, rows[-1][1]), (7, "é ßx")]
    counts = {row[0]: Counter(_terms(row[1])) for row in rows}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(map(bool, lengths.values())), sum(lengths.values())
    holding = Counter(t for c in counts.values() for t in c)
    expected = []
    for item, text in items:
        scores = {}
        for i, c in counts.items():
            norm = 25 + 75 * lengths[i] * n // total
            scores[i] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                            * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in _terms(text) if t in c)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = lexical.best_documents(spark.createDataFrame(items, "item_id long, text string"), docs)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def _tree(nodes):
    """Root of a tree, and for every leaf its (place, siblings) per level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf].append((i - run[0], [nodes[j] for j in run if j != i]))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [sha256("".join(nodes[i] for i in run).encode()).hexdigest() for run in runs]
    return nodes[0], paths


def test_slices_of_postings_hold_few_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical, "DOCUMENTS_PER_SLICE", 7, raising=False)
    docs = spark.createDataFrame([(i, f"one two w{i}") for i in range(40)], "doc_id long, text string").coalesce(1)
    postings = lexical._postings(docs, "doc_id", "text", np.ones(lexical.FILTER_PLACES, bool)).collect()
    held = [row.docs for row in postings if row.term is None]
    assert sorted(i for ids in held for i in ids) == list(range(40)) and max(map(len, held)) == 7
    assert sum(len(row.places) for row in postings if row.term is not None) == 120


def test_texts_are_read_in_small_batches(spark):
    def sizes(batches):
        for ids, texts in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(texts)])], ["n"])

    docs = spark.range(3000).selectExpr("id", "cast(id as string) AS text").coalesce(1)
    found = [row.n for row in jaccard._map_texts(docs, sizes, "n long").collect()]
    assert sum(found) == 3000 and max(found) <= 1024


@pytest.mark.parametrize("copies", [1, 9])
def test_manifest_matches_trees_built_whole(spark, rows, copies):
    # Nine times the rows make trees of several blocks.
    rows = [(row[0] + 10_000 * k, *row[1:]) for k in range(copies) for row in rows]
    fields = [0, 2, 1]
    groups = {}
    for row in sorted(rows):
        parts = ["-" if row[i] is None else f"{len(str(row[i]).encode())}:{row[i]}" for i in fields]
        groups.setdefault(row[2], []).append((row[0], sha256("".join(parts).encode()).hexdigest()))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [_tree([leaf for _, leaf in groups[name]]) for name in names]
    root, tops = _tree([top for top, _ in trees])
    expected = {}
    for name, (subroot, paths), top in zip(names, trees, tops):
        for (doc_id, leaf), path in zip(groups[name], paths):
            expected[doc_id] = (leaf, subroot, root, "".join(d for _, others in path + top for d in others))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = merkle.check_rows(merkle.manifest(docs, ["doc_id", "source", "text"], "source", "doc_id", also=["id", "tree"]))
    found = found.collect()
    assert {r.doc_id: tuple(r[c].hex() for c in ("leaf", "subroot", "root", "siblings")) for r in found} == expected
    assert all(r.folded_root == r.root and r.id == "x" and r.tree is None for r in found)
    assert any(len(leaves) > merkle.BLOCK for leaves in groups.values()) == (copies > 1)


def test_altered_rows_lead_to_another_root(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "s") for i in range(5)], "doc_id long, text string, source string")
    found = merkle.manifest(docs, ["doc_id", "text"], "source", "doc_id")
    changed = found.selectExpr("*", "IF(doc_id = 3, unhex(sha2('other', 256)), leaf) AS now")
    checked = merkle.check_rows(changed, "now").collect()
    assert {r.doc_id for r in checked if r.folded_root != r.root} == {3}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert jaccard.similar_documents(none).count() == 0
    assert lexical.best_documents(items, none).count() == 0
    assert lexical.best_documents(items.where("false"), docs).count() == 0
    assert merkle.manifest(none, ["doc_id", "text"], "source", "doc_id").count() == 0
