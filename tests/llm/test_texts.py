"""Text operators against plain Python versions, on small rows with odd cases.

All texts, ids, credentials and pages are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import (
    article, bpe, credentials, exact_copies, near_copies, packing, quality, repeats, suffixes, toxicity, url_rules,
)
from tillroll.llm.components import connected_components

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, kept string, spans string"
PASSAGE = "The quick brown fox jumps over the lazy dog while seven wizards boil strange tea in a copper pot at dawn. "


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, repeated rows and columns named like results."""
    rng = random.Random(5)
    words = [rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice("xyz") for _ in range(200)]
    long = " ".join(rng.choice(words) for _ in range(30_000))
    texts = [None, "", " \n ", "a", long, long + " end", PASSAGE * 3, "Start. " + PASSAGE, PASSAGE.upper(),
             "aaaa" * 100, "<|endoftext|> it's 12 times  ßé 中文 \x00", "tiny text", "tiny  text"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], rows[0], (None, PASSAGE, None, None)], SCHEMA)


def test_encoding_equals_the_library_and_decodes_back(docs):
    library = Tokenizer.from_file(TOKENIZER)
    encoded = bpe.encode_texts(docs.select("doc_id", "text"), TOKENIZER)
    expected = Counter((r.doc_id, str(library.encode(r.text or "", add_special_tokens=False).ids))
                       for r in docs.collect())
    assert Counter((r.doc_id, str(r.ids)) for r in encoded.collect()) == expected
    decoded = bpe.decode_ids(encoded, TOKENIZER)
    assert Counter(map(tuple, decoded.collect())) == Counter((r.doc_id, r.text or "") for r in docs.collect())


def test_packing_places_every_token_once(docs):
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), TOKENIZER, 1, 64).collect()
    library = Tokenizer.from_file(TOKENIZER)
    for row in docs.dropDuplicates(["doc_id"]).where("doc_id is not null").collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        assert [i for p in own for i in p.ids] == library.encode(row.text or "", add_special_tokens=False).ids + [1]
    sizes = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes[p.sequence_id]
        sizes[p.sequence_id] += p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sizes.values())


def test_words_in_use_stay_remembered(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_CHUNKS", 50)
    coder, library, learned = bpe.PairIndexCodec(bpe.read_definition(TOKENIZER)), Tokenizer.from_file(TOKENIZER), []
    learn = coder._learn
    monkeypatch.setattr(coder, "_learn", lambda words: learned.extend(words) or learn(words))
    for i in range(30):
        text = "often it's-used " + " ".join(f"word{i}x{j}" for j in range(20))
        assert coder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
    assert learned.count("often") == 1 and len(coder.known) + len(coder.older) < 400


def test_only_rare_characters_need_the_slow_word_pattern(monkeypatch):
    used, whole = [], bpe.word_pattern()
    patterns = bpe.word_pattern
    monkeypatch.setattr(bpe, "word_pattern", lambda *last: used.append(last) or patterns(*last))
    coder, library = bpe.PairIndexCodec(bpe.read_definition(TOKENIZER)), Tokenizer.from_file(TOKENIZER)
    common, rare = "It's 12x, Grüße\u3000 (漢字)!\uffff  end", "a, \U0001d518b\U0001f600 \U0001d7d9c!"
    for text, last in ((common, {(0xFFFF,)}), (rare, {(0xFFFF,), (0x10FFFF,)})):
        used.clear()
        assert coder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
        assert set(used) == last
        assert bpe.split_words(text) == whole.findall(text)


def test_few_documents_are_tokenized_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "TOKENS_AT_ONCE", 1)
    monkeypatch.setattr(packing, "DOCUMENTS_AT_ONCE", 10, raising=False)
    docs = spark.createDataFrame([(i, "a b") for i in range(40)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(docs, TOKENIZER, 1, 1024).collect()
    together = {}
    for p in pieces:
        together.setdefault(p.sequence_id, set()).add(p.doc_id)
    assert {p.doc_id for p in pieces} == set(range(40)) and max(map(len, together.values())) <= 10


def test_dropping_copies_leaves_columns_named_like_its_marks(spark):
    rows = [(1, "a b", "mine", "g1"), (2, "ab", "mine", "g2"), (3, "c", None, "g3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, group_size string")
    assert sorted(map(tuple, exact_copies.drop_copies(docs).collect())) == [rows[0], rows[2]]


def test_exact_copies(docs):
    marked = {(r.doc_id, r.text): r for r in exact_copies.mark_copies(docs).collect()}
    assert marked[12, "tiny  text"].kept and not marked[11, "tiny text"].kept
    assert marked[11, "tiny text"].keep_id == 12 and marked[0, None].group_size == 4
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    normal = [re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in kept.collect()]
    everything = {re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in docs.collect()}
    assert sorted(normal) == sorted(everything)


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_fingerprint_links_equal_brute_force(spark, distance):
    rng = np.random.default_rng(distance)
    seeds = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    prints = [int(s) for s in seeds]
    for _ in range(150):
        value = prints[rng.integers(len(prints))]
        for bit in rng.integers(0, 64, rng.integers(1, 6)):
            value ^= 1 << int(bit)
        prints.append(value)
    prints = sorted(set(np.array(prints, np.uint64).view(np.int64).tolist()))
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    found = {r.node: r.component for r in connected_components(
        near_copies.link_fingerprints(table, len(prints) * 5_000, distance)).collect()}
    values = np.array(prints, np.int64).view(np.uint64)
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= distance)
    labels = near_copies.smallest_links(len(prints), a, b)
    assert [found.get(p, p) for p in prints] == [prints[i] for i in labels]


def test_near_copies_of_odd_rows(docs):
    found = near_copies.near_copies(docs).collect()
    assert len(found) == docs.count()
    groups = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[5] == 4
    assert near_copies.drop_near_copies(docs).columns == docs.columns


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {
        **dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_suffix_array_equals_sorting():
    rng = random.Random(2)
    for _ in range(300):
        text = [rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffixes.suffix_array(np.array(text), 10).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_only_windows_that_may_repeat_are_sorted(monkeypatch):
    rng, sorted_bytes, sort = random.Random(8), [], repeats._sorted_repeats
    monkeypatch.setattr(repeats, "_sorted_repeats", lambda p, n: sorted_bytes.append(sum(map(len, p))) or sort(p, n))
    shared = rng.randbytes(150)
    pieces = [rng.randbytes(400) + shared + rng.randbytes(rng.randrange(300)) for _ in range(20)] + [shared[:120], b"a" * 130]
    seen: set[bytes] = set()
    for piece, flags in zip(pieces, repeats.repeated_windows(pieces, 100)):
        for start, again in enumerate(flags):
            assert again == (piece[start : start + 100] in seen)
            seen.add(piece[start : start + 100])
    assert 0 < sum(sorted_bytes) < sum(map(len, pieces)) // 10


@pytest.mark.parametrize("crowd", [0, 5_000])
def test_repeats_equal_brute_force(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found, seen = {r.doc_id: r for r in repeats.remove_repeats(rows).collect()}, set()
    for row in sorted(rows.collect()):
        data = (row.text or "").encode()
        gone = set()
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone.update(range(start, start + 100))
            seen.add(window)
        assert found[row.doc_id].kept == bytes(b for i, b in enumerate(data) if i not in gone)


def test_many_pieces_around_one_phrase_are_parted():
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefgh ", k=80)) + PASSAGE[:95] + "".join(rng.choices("abcdefgh ", k=80))
             for _ in range(400)]
    wanted = [[{"first": int(a), "count": int(n), "key": int(k.view(np.int64)), "crowded": True}
               for a, n, k in zip(*repeats.window_pieces(t.encode(), 100))] for t in texts]
    assert max(Counter(p["key"] for pieces in wanted for p in pieces).values()) > 300
    batch = pa.RecordBatch.from_pydict({"id": range(400), "text_hash": range(400), "text": texts, "wanted": wanted})
    names = ["id", "text_hash", "first", "key", "within", "body"]
    parted = pa.Table.from_batches(repeats._texts_of_pieces([batch], 100, names))
    assert parted.num_rows == sum(len(t) - 99 for t in texts)
    # Only equal windows meet.
    windows = Counter(t[i : i + 100] for t in texts for i in range(len(t) - 99))
    assert sorted(Counter(parted["key"].to_pylist()).values()) == sorted(windows.values())


def test_quality_ledger_and_ablation(docs):
    ledger = quality.quality_ledger(docs.select("doc_id", "text"))
    by_id = {r.doc_id: r for r in ledger.collect()}
    assert by_id[0].n_words == 0 and by_id[6].n_repeat_words == by_id[6].n_words == 63
    costs = {r.rule: (r.failed, r.failed_alone) for r in quality.ablation(ledger, "basic").collect()}
    assert set(costs) == {"too_few_words", "repeated_phrases"} and costs["repeated_phrases"][1] == 2
    assert quality.keep_good(docs).columns == docs.columns


def test_credentials(spark):
    key, secret = "AKIA" + "B7" * 8, "wJalrXUtnFEMI/K7MDENG/bPxRfiCYzzzzzTESTS"
    texts = [None, "", f"é {key} then {secret} done", secret, "token=ab token = 'abcdef' " + "0f" * 12, key + " " * 900 + secret]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    spans = {r.doc_id: r.s for r in credentials.find_credentials(rows).select(
        "doc_id", credentials.listed(credentials.F.col("spans")).alias("s")).collect()}
    assert spans == {0: "", 1: "", 2: "access:2:22,secret:28:68", 3: "", 4: "assign:9:24,hex:26:50", 5: "access:0:20"}
    masked = {r.doc_id: r.text for r in credentials.mask_credentials(rows).collect()}
    assert masked[2] == "é [credential] then [credential] done" and masked[3] == secret and masked[0] is None


def test_keys_assigned_without_space_or_quote(spark):
    # Both credentials are made up for the test.
    key, secret = "AKIA" + "B7" * 8, "wJalrXUtnFEMI/K7MDENG/bPxRfiCYzzzzzTESTS"
    lines = "aws_access_key_id={}\naws_secret_access_key={}\nregion=here"
    rows = spark.createDataFrame([(1, lines.format(key, secret)), (2, f"aws_secret_access_key={secret}")], "doc_id int, text string")
    masked = {r.doc_id: r.text for r in credentials.mask_credentials(rows).collect()}
    assert masked == {1: lines.format("[credential]", "[credential]"), 2: f"aws_secret_access_key={secret}"}


def test_articles():
    page = ("<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article>"
            "<h1>A &amp; B</h1><p>First\n  line<br>here<p>Second.</p><section class='comments'><p>Nice!</p></section>"
            "</article><aside>More</aside><footer>End</footer>")
    assert article.main_text(page) == "A & B\nFirst line here\nSecond."
    assert article.main_text("") == article.main_text("<nav>x</nav>") == ""
    assert article.main_text("plain words") == "plain words"


@pytest.mark.parametrize("tag", ["div", "section"])
def test_articles_without_an_article_element(tag):
    short = [f"Short line {i}." for i in range(12)]
    parts = ["A title", PASSAGE.strip() * 4, *short, PASSAGE.strip() * 3, "The end."]
    body = "".join(f"<{tag}><p>{part}</p></{tag}>" for part in parts)
    menu = "".join(f"<div><a href='/{i}'>Menu {i}</a></div>" for i in range(8))
    for page in (body, menu + body, menu + body + menu, f"<div>{menu}</div><div>{body}</div>"):
        assert article.main_text(f"<body>{page}</body>").split("\n") == parts


def test_url_rules_follow_aliases(spark):
    rules = url_rules.parse_rules("block bad.example/\nallow bad.example/ok/")
    link = '<link rel="canonical" href="http://bad.example/1">'
    pages = [(1, "http://www.bad.example/1", ""), (2, "http://fine.example/copy", link), (3, "http://bad.example/ok/2", link),
             (4, "http://other.example/", None), (5, None, None), (6, "bad.example/1", "")]
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), rules)
    verdicts = {r.page_id: r.verdict for r in found.collect()}
    # Pages 1 to 3 are aliases: page 3 has an allow rule of its own, which speaks for page 2 as well.
    assert verdicts == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow", 6: "allow"}


def test_url_rules_speak_for_uncrawled_ends_of_links(spark):
    rules = url_rules.parse_rules("block bad.example/\nallow bad.example/ok/\nblock fine.example/private/")
    canonical = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "http://one.example/", canonical("https://bad.example/gone")),
        (2, "http://bad.example/2", canonical("http://bad.example/ok/2")),
        (3, "http://fine.example/a/b?x=1", canonical("../private/page")),
        (4, "http://fine.example/private", canonical("private/./page?u=http://bad.example/")),
        (5, "http://fine.example/c", '<base href="/private/">' + canonical("c")),
        (6, "http://six.example/", ""), (7, "http://seven.example", canonical("mailto:a@bad.example")),
        (8, "http://eight.example/", canonical("http://bad.example/ok/8")), (9, "http://eight.example/x", canonical("./")),
    ]
    moved = spark.createDataFrame([("http://six.example/", "http://bad.example/6")], "a string, b string")
    table = spark.createDataFrame(pages, "page_id int, url string, html string")
    verdicts = {r.page_id: r.verdict for r in url_rules.judge_urls(table, rules, redirects=moved).collect()}
    # A page's own rule decides before those of its aliases, so page 2 stays blocked.
    assert verdicts == {1: "block", 2: "block", 3: "block", 4: "block", 5: "block", 6: "block",
                        7: "allow", 8: "allow", 9: "allow"}


def test_relative_links(spark):
    base = "http://h.example/a/b?q=1"
    cases = {"c": "/a/c", "./c/": "/a/c/", "../c": "/c", "../../../c": "/c", "..": "/", "?p=2": "/a/b?p=2", "/r": "/r",
             "c?u=http://x.example/": "/a/c?u=http://x.example/"}
    rows = spark.createDataFrame([(link, base) for link in cases], "link string, base string")
    found = rows.select("link", url_rules.resolved(rows.link, rows.base).alias("full")).collect()
    assert {r.link: r.full for r in found} == {link: "http://h.example" + path for link, path in cases.items()}


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioubcdt", k=5)) for _ in range(80)]
    rows = []
    for i in range(400):
        text, label = rng.choices(words, k=40), int(i % 4 == 0)
        rows.append((i, " ".join(text + ["grobbel", "snarkle"] * label), label))
    table = spark.createDataFrame([*rows, (400, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.train(table, table, toxicity.F.col("doc_id") < 300)
    scores = {r.doc_id: r.score for r in model.score(table).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows[300:]) and 0 <= scores[400] < 0.5


def test_texts_without_a_label_stay_out_of_the_join(spark, tmp_path):
    docs = spark.range(5000).selectExpr("id", "cast(id as string) AS text")
    marked = spark.range(0, 5000, 50).selectExpr("cast(id as int) AS id", "cast(id % 2 as int) AS label")
    labelled = toxicity._add_labels(docs, marked, str(tmp_path / "filter"))
    assert sorted(map(tuple, labelled.collect())) == [(i, str(i), 0) for i in range(0, 5000, 50)]
    left = toxicity.may_have(
        docs.withColumn("key", F.xxhash64("id")), "key", spark.read.parquet(str(tmp_path / "filter")), "flag"
    ).where("flag")
    assert 100 <= left.count() < 110


def test_toxic_words_are_ranked_by_cover_and_count_texts_once(spark, monkeypatch):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioubcdt", k=5)) for _ in range(80)]
    # "grob" is in most toxic texts and two others, "zix" in six toxic ones, "wug" in one with many copies.
    rows = [(i, " ".join(rng.choices(words, k=20) + ["grob"] * (i % 4 == 0 or i < 3) + ["zix"] * (i % 4 == 0 and i < 24)),
             int(i % 4 == 0)) for i in range(400)]
    rows += [(400 + i, "wug " + " ".join(words[:5]), 1) for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    listed = toxicity.train(table, table, toxicity.F.lit(True), max_labelled=40).weights
    assert {"grob$", "zix$"} <= set(listed) and "wug$" not in listed
    monkeypatch.setattr(toxicity, "MAX_TERMS", 2)
    assert set(toxicity.train(table, table, toxicity.F.lit(True)).weights) == {"grob$", "grob"}


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    for result in (
        near_copies.near_copies(none), repeats.remove_repeats(none), exact_copies.drop_copies(none),
        quality.keep_good(none), credentials.mask_credentials(none), packing.pack_documents(none, TOKENIZER, 1),
        toxicity.train(none, none.withColumn("toxic", toxicity.F.lit(1)), toxicity.F.lit(True)).score(none),
    ):
        assert result.collect() == []


def test_links_with_escaped_ampersands_lead_to_their_page(spark):
    link = '<link rel="canonical" href="http://three.example/p?a=1&amp;b=2&#38;c=3">'
    row = spark.createDataFrame([(link,)], "html string").select(url_rules.declared_target(F.col("html"))).first()
    assert row[0] == "http://three.example/p?a=1&b=2&c=3"


def test_token_digests_and_checksums_equal_those_of_the_library(docs):
    library = Tokenizer.from_file(TOKENIZER)

    def digests(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        return len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(decoded.encode()).hexdigest()

    found = bpe.digest_tokens(docs.select("doc_id", "text"), TOKENIZER).collect()
    assert Counter(map(tuple, found)) == Counter((r.doc_id, *digests(r.text)) for r in docs.collect())
    place = ["doc_id", "start", "sequence_id", "offset"]
    # Both are packed from one partition, so that pieces lie in the same places.
    full, short = (packing.pack_documents(docs.coalesce(1), TOKENIZER, 1, 64, checksums=c) for c in (False, True))
    expected = Counter((*[p[c] for c in place], crc32(np.array(p.ids, "<u4").tobytes())) for p in full.collect())
    assert Counter(map(tuple, short.select(*place, "ids_crc32").collect())) == expected
