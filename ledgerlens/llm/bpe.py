"""Byte-pair encoding and decoding of text columns with a word-end vocabulary file.

The file is a ``tokenizers`` JSON description of a BPE model whose words end in
a suffix. Texts are cut into runs, at white space and between ASCII characters of
different words. Only runs that a Python worker has not met yet are split into
words and merged, many words at a time.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SHORT_WORD = 32  # bytes up to which a word is merged by scanning its array of ranks
KEPT_RUNS = 600_000  # runs of text whose ids a worker remembers
CHUNK_BYTES = 1 << 22  # text whose runs are looked up together
_NO_RANK = np.int32(2**31 - 1)
# Vocabularies write a byte that has no visible character as a letter from U+0100 on, in order.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SHOWN = {byte: 0x100 + i for i, byte in enumerate(_HIDDEN)}
_LETTERS = [chr(_SHOWN.get(byte, byte)) for byte in range(256)]
_BYTES = {letter: byte for byte, letter in _SHOWN.items()}
# Kinds of bytes in a text. What stands beside a bound one may belong to the same word.
_SPACE, _LETTER, _DIGIT, _SIGN, _BOUND = range(5)


class WordTokenizer:
    """A BPE vocabulary with its text rules, built from the file's JSON text."""

    def __init__(self, description: str):
        parsed = json.loads(description)
        model = parsed["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        # Pairs of ids in sorted order with their ranks, and the id that each merge makes.
        pairs = np.array([(self.ids[a] << 32) | self.ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = np.append(pairs[order], 2**62), np.append(order, _NO_RANK).astype(np.int32)
        self.made = np.array([self.ids[a + b] for a, b in merges], dtype=np.int32)
        self.inner = np.array([self.ids[letter] for letter in _LETTERS], dtype=np.int32)  # byte to id within a word
        self.final = np.array([self.ids[letter + self.suffix] for letter in _LETTERS], dtype=np.int32)  # and at its end
        # Only the text rules are needed from here, so the vocabulary is not loaded a second time.
        rules = Tokenizer.from_str(json.dumps({**parsed, "added_tokens": [], "model": {**model, "vocab": {}, "merges": []}}))
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        pattern = next(s for s in parsed["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")["pattern"]
        self.latin_words = regex.compile(pattern["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        named = {**self.ids, **self.special}
        self.tokens = np.empty(max(named.values()) + 1, dtype=object)
        for token, i in named.items():
            self.tokens[i] = token
        self.kinds = bytes(self._kind(chr(byte)) for byte in range(256))
        example = {_LETTER: "a", _DIGIT: "1", _SIGN: "."}
        apart = [a == _SPACE or a in example and b in example and len(self.latin_words(example[a] + example[b])) == 2
                 for a in range(8) for b in range(8)]
        self.apart = bytes(apart).ljust(256, b"\0")  # for two kinds side by side, whether a run begins between them
        self.runs: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> WordTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    @classmethod
    def shared(cls, description: str) -> WordTokenizer:
        """One tokenizer for all tasks of a Python worker, so that known runs stay known."""
        last = getattr(cls, "latest", None)
        if last is None or last[0] != description:
            last = cls.latest = (description, cls(description))
        return last[1]

    def _kind(self, char: str) -> int:
        if char in " \t\n\v\f\r":
            return _SPACE
        if not char.isascii() or char == "'" or not char.isalpha() and any(char in token for token in self.special):
            return _BOUND
        return _LETTER if char.isalpha() else _DIGIT if char.isdigit() else _SIGN

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], _NO_RANK)

    def _merge_short(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Merge words of one length together, one row each.

        ``parts`` holds each word's parts side by side and ``ranks`` the rank of
        every neighbouring pair. A round finds each row's lowest rank, joins
        that pair, deletes the boundary and looks up the two ranks beside it.
        """
        letters = np.frombuffer(b"".join(words), dtype=np.uint8).reshape(len(words), -1)
        parts = self.inner[letters]
        parts[:, -1] = self.final[letters[:, -1]]
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        index = np.arange(len(words))
        while len(index):
            width = parts.shape[1]
            lowest = ranks.min(axis=1) if width > 1 else np.full(len(index), _NO_RANK)
            done = lowest == _NO_RANK
            if done.any():
                ids, size = parts[done].tobytes(), parts.itemsize * width
                for turn, i in enumerate(index[done].tolist()):
                    yield words[i], ids[turn * size:(turn + 1) * size]
                index, parts, ranks, lowest = index[~done], parts[~done], ranks[~done], lowest[~done]
                continue
            row, at = np.arange(len(index)), ranks.argmin(axis=1)
            keep = np.ones(parts.shape, dtype=bool)
            keep[row, at + 1] = False
            parts[row, at] = self.made[lowest]
            parts = parts[keep].reshape(len(index), width - 1)
            keep = np.ones(ranks.shape, dtype=bool)
            keep[row, at] = False
            ranks = ranks[keep].reshape(len(index), width - 2)
            some = np.flatnonzero(at > 0)
            ranks[some, at[some] - 1] = self._rank(parts[some, at[some] - 1], parts[some, at[some]])
            some = np.flatnonzero(at < width - 2)
            ranks[some, at[some]] = self._rank(parts[some, at[some]], parts[some, at[some] + 1])

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges with a heap of pairs, for words too long to scan again and again."""
        parts: list[str | None] = [_LETTERS[byte] for byte in word]
        parts[-1] += self.suffix
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(self.ranks[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j == end or parts[j] != right:
                continue  # one of the two parts has changed since
            parts[i], parts[j] = left + right, None
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (pair := (parts[a], parts[b])) in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], a, *pair))
        return np.array([self.ids[part] for part in parts if part is not None], dtype=np.int32).tobytes()

    def _merge(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The ids of distinct words."""
        merged: dict[bytes, bytes] = {}
        by_length: dict[int, list[bytes]] = {}
        for word in words:
            if len(word) <= SHORT_WORD:
                by_length.setdefault(len(word), []).append(word)
            else:
                merged[word] = self._merge_long(word)
        for alike in by_length.values():
            merged.update(self._merge_short(alike))
        return merged

    def _pieces(self, run: str) -> list[bytes | int]:
        """The words of a run, and the ids of special tokens in it."""
        if run.isprintable() and max(run) < "\u0250" and "<|" not in run:
            # For Latin letters the rules below come to this, and it is much faster.
            return [word.encode() for word in self.latin_words(run.lower())]
        found: list[bytes | int] = []
        for part in self.special_parts.split(run):
            if part in self.special:
                found.append(self.special[part])
            elif part:
                found += [word.translate(_BYTES).encode("latin-1") for word, _ in self.split(self.normalize(part))]
        return found

    def _learn(self, runs: set[str]) -> None:
        """Encode runs not met before."""
        single: dict[str, bytes] = {}  # runs that are one word
        several: dict[str, list[bytes | int]] = {}
        for run in runs:
            word = run.lower()
            if word.isalpha() and (run.isascii() or max(run) < "\u0250"):
                single[run] = word.encode()
            else:
                several[run] = self._pieces(run)
        merged = self._merge({*single.values(), *(p for found in several.values() for p in found if isinstance(p, bytes))})
        self.runs.update((run, merged[word]) for run, word in single.items())
        for run, found in several.items():
            self.runs[run] = b"".join([merged[p] if isinstance(p, bytes) else np.int32(p).tobytes() for p in found])

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each whole text; strings of special tokens become their ids."""
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        parts, first = [pa.array([], pa.list_(pa.int32()))], 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
            parts.append(self._encode_chunk(texts.slice(first, last - first)))
            first = last
        ids = pa.concat_arrays(parts)
        del parts
        pa.default_memory_pool().release_unused()  # or the worker holds on to it while other steps run
        return ids

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Texts without their white space in runs that can be encoded one by one, and each text's bounds among them.

        A run ends at white space and between ASCII characters of different words.
        """
        texts = texts.cast(pa.string())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
        size = int(offsets[-1] - offsets[0])
        if not size:
            return pa.array([], pa.string()), np.zeros(len(texts) + 1, dtype=np.int64)
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8, count=size, offset=int(offsets[0]))
        offsets = offsets - offsets[0]
        kinds = np.frombuffer(data.tobytes().translate(self.kinds), dtype=np.uint8)
        begins = np.ones(size, dtype=bool)
        begins[1:] = np.frombuffer((kinds[:-1] << 3 | kinds[1:]).tobytes().translate(self.apart), dtype=bool)
        begins[offsets[offsets < size]] = True
        kept = kinds != _SPACE
        data = data[kept]
        ends = np.append(np.flatnonzero(begins[kept]), len(data)).astype(np.int32)
        runs = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data))
        return runs, np.searchsorted(np.flatnonzero(begins & kept), offsets)

    def _encode_chunk(self, texts: pa.Array) -> pa.ListArray:
        """Cut texts into runs, look up each distinct run once and lay its ids out wherever it stands."""
        runs, bounds = self._cut(texts)
        coded = runs.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # Forgetting comes first, so that no run of this chunk is dropped before its lookup.
        if len(self.runs) > KEPT_RUNS:
            self.runs.clear()
        fresh = set(distinct).difference(self.runs)
        if fresh:
            self._learn(fresh)
        found = [self.runs[run] for run in distinct]
        ids = np.frombuffer(b"".join(found), dtype=np.int32)
        size = np.fromiter(map(len, found), np.int32, len(found)) // 4
        start = np.cumsum(size, dtype=np.int32) - size
        run = coded.indices.to_numpy()
        count = size[run]
        end = np.zeros(len(run) + 1, dtype=np.int32)
        np.cumsum(count, out=end[1:])
        at = np.repeat(start[run] - end[:-1], count) + np.arange(end[-1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(end[bounds], pa.int32()), pa.array(ids[at], pa.int32()))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by spaces, special ones and word ends included."""
        return " ".join(self.tokens[ids])


def shared_tokenizer(tokenizer_file: str) -> Callable[[], WordTokenizer]:
    """A function that gives tasks their tokenizer.

    The vocabulary is read where the job starts and travels with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        description = file.read()
    return lambda: WordTokenizer.shared(description)


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids (``array<int>``) of a text column; null and empty texts have none."""
    tokenizer = shared_tokenizer(tokenizer_file)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return tokenizer().encode_column(texts.fill_null(""))

    return ids_of(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text that token ids stand for; null ids give null."""
    tokenizer = shared_tokenizer(tokenizer_file)

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        decoded = tokenizer().decode
        return pa.array([decoded(value.values.to_numpy()) if value.is_valid else None for value in lists], pa.string())

    return text_of(ids)
