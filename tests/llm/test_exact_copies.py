"""Exact duplicates against a plain Python version. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tillroll.llm import exact_copies


@pytest.mark.parametrize("filter_bits", [64, 1 << 26])
def test_copies_equal_brute_force_however_full_the_filters_are(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(exact_copies, "FILTER_BITS", filter_bits)
    rng = random.Random(3)
    # Few letters make many copies; long texts differ only behind the hashed beginning.
    texts = ["".join(rng.choices("ab \n\t", k=rng.randint(0, 7))) for _ in range(300)]
    texts += ["x" * 400 + rng.choice("ab") + rng.choice(["", " "]) for _ in range(40)] + [None, "", " ", "c" * 5_000]
    rows = [(i, text, "own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _full string")
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {i: (min(group)[1], len(group), (size, i) == min(group))
                for group in groups.values() for size, i in group}
    marked = exact_copies.mark_copies(docs).collect()
    assert len(marked) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in marked} == expected
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [row for row in rows if expected[row[0]][2]]
