"""Byte-level BPE encoding and decoding with a public tokenizer's vocabulary.

The merges are applied to all new words of a batch at once. An index maps each pair of
neighbouring symbols to all its positions. Ranks are applied in ascending order, each at
all positions of its pair, and only the index entries of changed neighbours are updated.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm.batches import map_column, texts_of

# Chunks of text that a worker remembers, and their characters, before it forgets those not seen lately.
REMEMBERED_CHUNKS = 300_000
REMEMBERED_CHARACTERS = 3 << 22
# Words that are merged together and characters of text encoded together, to bound memory.
WORDS_AT_ONCE = 1 << 17
CHARACTERS_AT_ONCE = 1 << 23
END, GONE = -1, -2
WHITE_SPACE = [chr(i) for i in range(0x3001) if chr(i).isspace() and not 0x1C <= i <= 0x1F]
SPACE_AFTER_SPACE = re.compile("[" + "".join(map(re.escape, WHITE_SPACE)) + "] ")


@lru_cache(maxsize=2)
def word_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """How byte-level vocabularies split a text with characters up to ``last`` into words before merging."""
    def characters(category: str) -> str:
        members = [i for i in range(last + 1) if unicodedata.category(chr(i))[0] == category]
        starts = [a for a, b in zip(members, [None, *members]) if b is None or a > b + 1]
        ends = [a for a, b in zip(members, [*members[1:], None]) if b is None or b > a + 1]
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))

    letter, number, space = characters("L"), characters("N"), "".join(map(re.escape, WHITE_SPACE))
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def split_words(text: str) -> list[str]:
    """The words of a text. Without characters above U+FFFF, a pattern that ends there finds them much faster."""
    return word_pattern(sys.maxunicode if max(text, default="") > "\uffff" else 0xFFFF).findall(text)


class PairIndexCodec:
    """Encodes texts to token ids and back, given a tokenizer's JSON definition.

    Added tokens, such as an end-of-text mark, are recognised in texts as one token.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocabulary, symbols = model["model"]["vocab"], _byte_symbols()
        self.added = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.bytes_of = [b""] * (max([*vocabulary.values(), *self.added.values()]) + 1)
        for token, i in vocabulary.items():
            self.bytes_of[i] = bytes(symbols.get(c, 63) for c in token)
        for token, i in self.added.items():
            self.bytes_of[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int32)
        for character, byte in symbols.items():
            self.byte_ids[byte] = vocabulary[character]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        # For each rank the two ids that merge and the id that they become.
        self.merges = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], np.int64)
        keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        # Ranks take two bytes where they fit, as numpy sorts those several times faster.
        self.key_ranks = np.append(np.argsort(keys, kind="stable"), len(keys)).astype(np.min_scalar_type(len(keys)))
        self.keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        marks = sorted(self.added, key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(map(re.escape, marks)) + ")") if marks else None
        self.known: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        """Set the remembered chunks aside, and drop those that were set aside before."""
        self.older = self.known
        self.known = {"": b""} | {mark: np.int32(i).tobytes() for mark, i in self.added.items()}
        self.known_characters = 0

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or the number of ranks if it never merges."""
        keys = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self.keys, keys)
        return np.where((self.keys[found] == keys) & (left >= 0), self.key_ranks[found], len(self.merges))

    def _merge(self, ids: np.ndarray) -> None:
        """Apply all merges in place; positions that a merge used up become GONE."""
        after = np.arange(1, len(ids) + 1, dtype=np.int32)
        before = after - 2
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def index(ranks: np.ndarray, positions: np.ndarray) -> None:
            merging = ranks < len(self.merges)
            ranks, positions = ranks[merging], positions[merging]
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(ranks)]
            for start, end in zip(bounds, bounds[1:]):
                if end > start:
                    rank = int(ranks[start])
                    if rank not in places:
                        heappush(active, rank)
                    places[rank].append(positions[start:end])

        index(self._ranks(ids[:-1], ids[1:]), np.arange(len(ids) - 1, dtype=np.int32))
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, merged = self.merges[rank].tolist()
            found = places.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            at = at[(ids[at] == left) & (ids[after[at]] == right)]
            if left == right and len(at) > 1:
                # In a run of equal symbols every second pair merges, from the left.
                place, chained = np.arange(len(at)), np.r_[False, after[at[:-1]] == at[1:]]
                at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            if not len(at):
                continue
            used = after[at]
            ids[at], ids[used] = merged, GONE
            after[at] = following = after[used]
            before[following] = at
            previous = before[at]
            changed = np.concatenate([previous, at])
            index(
                self._ranks(ids[changed], np.concatenate([ids[at], ids[following]])), changed
            )

    def _learn(self, words: list[str]) -> list[bytes]:
        """The ids of many words, merged together."""
        encoded = [w.encode("utf-8", "surrogatepass") for w in words]
        # One END before each word keeps pairs from reaching over it.
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        starts = np.cumsum(sizes) - sizes
        ids = np.full(int(sizes.sum()) + 1, END, np.int32)
        inside = np.ones(len(ids), bool)
        inside[starts] = inside[-1] = False
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        self._merge(ids)
        tokens = ids >= 0
        ends = (4 * np.append(np.cumsum(tokens)[starts], tokens.sum())).tolist()
        flat = ids[tokens].tobytes()
        return [flat[start:end] for start, end in zip(ends, ends[1:])]

    def _recall(self, chunks: Iterable[str]) -> None:
        """Remember again those of the chunks that were set aside."""
        known, recall = self.known, self.older.get
        for chunk in chunks:
            ids = recall(chunk)
            if ids is not None:
                known[chunk] = ids

    def _ids_of(self, chunks: list[str]) -> list[bytes]:
        """The ids of chunks that no word reaches over."""
        if len(self.known) > REMEMBERED_CHUNKS or self.known_characters > REMEMBERED_CHARACTERS:
            self._forget()
        known = self.known
        new = [c for c in chunks if c not in known]
        self._recall(new)
        new = [c for c in new if c not in known]
        # Letters alone are one word, with or without a space before them.
        compound = [c for c in new if not (c.isalpha() or c[0] == " " and c[1:].isalpha())]
        words, sizes = set(new).difference(compound), []
        parts: list[str] = []
        for chunk in compound:
            found = split_words(chunk)
            parts += found
            sizes.append(len(found))
        words = words.union(parts).difference(known)
        self._recall(words)
        words = list(words.difference(known))
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = words[start : start + WORDS_AT_ONCE]
            known.update(zip(some, self._learn(some)))
        ids = map(known.__getitem__, parts)
        known.update(zip(compound, [b"".join(islice(ids, n)) for n in sizes]))
        self.known_characters += sum(map(len, new))
        return [known[c] for c in chunks]

    def _words(self, text: str) -> list[str] | None:
        """The words of a text that cannot be cut at every space, else None."""
        if self.marks is not None and any(mark in text for mark in self.added):
            parts = self.marks.split(text)
            return [w for p in parts for w in ([p] if p in self.added else split_words(p))]
        return split_words(text) if SPACE_AFTER_SPACE.search(text) else None

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [self._words(text) for text in texts]
        cut = pc.split_pattern(pa.array([t for t, w in zip(texts, words) if w is None], pa.string()), " ")
        coded = cut.values.dictionary_encode()
        chunks, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        bounds = cut.offsets.to_numpy()
        # All chunks but the first of a text have a space before them.
        first = [chunks[code] for code in codes[bounds[:-1]].tolist()]
        codes[bounds[:-1]] = np.arange(len(first)) + len(chunks)
        whole = list(set(chain.from_iterable(w for w in words if w is not None)))
        ids = self._ids_of([" " + c for c in chunks] + first + whole)
        by_word = dict(zip(whole, ids[len(ids) - len(whole):]))
        taken = pa.array(ids, pa.binary()).take(pa.array(codes))
        _, ends, data = taken.buffers()
        flat = np.frombuffer(data or b"", np.int32)
        cuts = (np.frombuffer(ends, np.int32)[bounds] // 4).tolist()
        plain = iter([flat[start:end] for start, end in zip(cuts, cuts[1:])])
        return [
            next(plain) if w is None else np.frombuffer(b"".join(map(by_word.__getitem__, w)), np.int32)
            for w in words
        ]

    def encode_each(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text, holding those of a few texts at a time."""
        start = characters = 0
        for end, text in enumerate(texts, 1):
            characters += len(text)
            if characters > CHARACTERS_AT_ONCE or end == len(texts):
                yield from self._encode(texts[start:end])
                start, characters = end, 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        return list(self.encode_each(texts))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that a list of token ids stands for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(definition: str) -> PairIndexCodec:
    """One codec per worker process and tokenizer, with its remembered words."""
    return PairIndexCodec(definition)


def read_definition(tokenizer_file: str) -> str:
    """A tokenizer's JSON file, read once where the job is planned; its size is that of the vocabulary."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``ids``, the token ids of the whole text.

    Null and empty texts have no ids. All other columns pass through; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def prepare():
        coder = codec(shared.value)

        def run(column):
            found = coder.encode(texts_of(column))
            ends = np.cumsum([0] + [len(ids) for ids in found], dtype=np.int64).astype(np.int32)
            flat = np.concatenate(found) if found else np.zeros(0, np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]
        return run

    return map_column(docs, text_col, prepare, "ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """Replace the ids column by ``text``, the text that the ids stand for (null: empty).

    Bytes that are not UTF-8 become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def prepare():
        coder = codec(shared.value)

        def run(column):
            lists = column.fill_null([]) if column.null_count else column
            ends, flat = lists.offsets.to_pylist(), lists.values
            return [pa.array(
                [coder.decode(flat[a:b].to_numpy().tolist()).decode("utf-8", "replace")
                 for a, b in zip(ends, ends[1:])], pa.string(),
            )]
        return run

    return map_column(encoded, ids_col, prepare, "text string")


def digest_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Replace the text column by digests that tell whether two tokenizations agree.

    ``n_tokens`` counts the ids, ``ids_sha256`` is over the decimal ids joined by commas, and
    ``decoded_sha256`` over the text decoded from them. Texts are encoded, decoded and hashed
    in one place, so neither ids nor decoded texts leave the worker. Null and empty texts have
    no ids. All other columns pass through; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def prepare():
        coder = codec(shared.value)

        def run(column):
            counts, of_ids, of_text = [], [], []
            for found in coder.encode_each(texts_of(column)):
                ids = found.tolist()
                counts.append(len(ids))
                of_ids.append(sha256(",".join(map(str, ids)).encode()).hexdigest())
                of_text.append(sha256(coder.decode(ids).decode("utf-8", "replace").encode()).hexdigest())
            return [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]
        return run

    return map_column(docs, text_col, prepare, "n_tokens long, ids_sha256 string, decoded_sha256 string")
