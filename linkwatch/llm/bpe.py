"""Byte-level BPE encoding and decoding by speculation and verification.

A text is split into words as its tokenizer file says. Each distinct word first
gets the longest vocabulary entries from left to right. BPE itself would give the
same tokens exactly if every adjacent pair is compatible: undoing the merges of
both tokens from the latest to the first, no merge across their border may come
before the merges that were undone. That test runs on all adjacent pairs of a
block at once. Only words with a pair that fails are merged step by step.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Split pattern of the byte-level pre-tokenizer.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stands between words in one string; no byte reads as it.
BORDER = "\u0100"
#: Lone surrogates, which no text holds, mark the start of a text, special tokens, and spaces next to other white space.
START, SPECIAL, KEPT_SPACE = "\ud800", "\ud801", "\ud802"
SPACES = re.compile(r"\s\s+")
#: Words whose tokens a worker remembers before it starts over.
REMEMBERED = 300_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes stand for themselves."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizer:
    """Encoder and decoder for the JSON text of a byte-level BPE tokenizer file.

    Tokens are numbered internally in the order of their merges: 0-255 are the
    bytes, 256 + i is the result of merge i.
    """

    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        letters, vocabulary = byte_letters(), data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes = [bytes([b]) for b in range(256)]
        own = {self.bytes[b]: b for b in range(256)}
        ids = {own[bytes([b])]: vocabulary[c] for c, b in letters.items()}
        parts = [(b, b) for b in range(256)]
        for merge in data["model"]["merges"]:
            a, b = (bytes(letters[c] for c in x) for x in (merge if isinstance(merge, list) else merge.split(" ")))
            number = len(self.bytes)
            parts.append((own[a], own[b]))
            own.setdefault(a + b, number)
            ids[number] = vocabulary["".join(merge) if isinstance(merge, list) else merge.replace(" ", "")]
            self.bytes.append(a + b)
        self.left, self.right = np.array(parts, np.int64).T
        self.ids = np.array([ids[i] for i in range(len(self.bytes))], np.int32)
        keys = self.left[256:] * len(parts) + self.right[256:]
        order = np.argsort(keys)
        self.pair_keys, self.pair_merges = keys[order], order + 256
        made = np.arange(256, len(parts))
        whole = self.compatible(self.left[made], self.right[made], made)
        self.lengths = np.array([len(b) for b in self.bytes])
        self.longest = ahocorasick.Automaton()
        for i, b in enumerate(self.bytes):
            if i < 256 or (whole[i - 256] and own[b] == i):
                self.longest.add_word(b.decode("latin-1"), i)
        self.longest.make_automaton()
        self.texts = {int(i): b for i, b in zip(self.ids, self.bytes)} | {i: c.encode() for c, i in self.special.items()}
        self.special_or_all = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")" if self.special else "(?!)")
        self.words = regex.compile(WORDS)
        self.forget()

    def compatible(self, a: np.ndarray, b: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
        """Whether BPE keeps the border between tokens ``a`` and ``b`` of each pair.

        With ``own``, the merge that joins the pair: whether nothing crosses the border before it.
        """
        fine = np.ones(len(a), bool)
        rows = np.arange(len(a))
        last = np.full(len(a), len(self.left)) if own is None else own
        a, b, before_a, before_b = a.copy(), b.copy(), last.copy(), last.copy()
        while len(rows):
            joined = self.ranks(a, b)
            crossed = (joined < before_a) & (joined <= before_b) & (joined < last)
            fine[rows[crossed]] = False
            go = ~crossed & (np.maximum(a, b) > 255)
            rows, a, b, before_a, before_b, last = (x[go] for x in (rows, a, b, before_a, before_b, last))
            undo = a > b
            before_a, before_b = np.where(undo, a, before_a), np.where(undo, before_b, b)
            a, b = np.where(undo, self.right[a], a), np.where(undo, b, self.left[b])
        return fine

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that each pair merges into; a number beyond all tokens where none does."""
        key = a * len(self.left) + b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_merges[at], len(self.left))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact BPE for all ``words`` side by side: each round applies every word's earliest, leftmost merge.

        Returns the tokens of all words and, for each token, the number of its word.
        """
        none, done = len(self.left), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        owner, tokens = np.repeat(np.arange(len(words)), sizes), np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        rank = np.append(np.where(owner[:-1] == owner[1:], self.ranks(tokens[:-1], tokens[1:]), none), none)[: len(tokens)]
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            first = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            if (ready := first == none).any():
                done.append((tokens[ready], owner[ready]))
                owner, tokens, rank, first = owner[~ready], tokens[~ready], rank[~ready], first[~ready]
            at = np.flatnonzero(rank == first)
            at = at[np.diff(owner[at], prepend=-1) != 0]
            tokens[at] = rank[at]
            left = np.ones(len(tokens), bool)
            left[at + 1] = False
            at -= np.arange(len(at))
            owner, tokens, rank = owner[left], tokens[left], rank[left]
            near = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(near + 1, len(tokens) - 1)
            joined = (after > near) & (owner[near] == owner[after])
            rank[near] = np.where(joined, self.ranks(tokens[near], tokens[after]), none)
        return tuple(map(np.concatenate, zip(*done)))

    def tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all ``words``, in order, and the word number of each; all borders are tested at once."""
        raw = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(sizes + 1)
        longest = np.fromiter((x for match in self.longest.iter_long(BORDER.join(r.decode("latin-1") for r in raw)) for x in match), np.int64)
        last, tokens = longest[::2], longest[1::2]
        owner = np.searchsorted(ends, last, side="right")
        sound = np.bincount(owner, self.lengths[tokens], len(raw)) == sizes
        at = np.flatnonzero(owner[:-1] == owner[1:])
        pairs, back = np.unique(tokens[at] * len(self.left) + tokens[at + 1], return_inverse=True)
        sound[owner[at[~self.compatible(pairs // len(self.left), pairs % len(self.left))[back]]]] = False
        failed = np.flatnonzero(~sound)
        merged, where = self.merge([raw[i] for i in failed.tolist()])
        tokens = np.concatenate([tokens[sound[owner]], merged])
        owner = np.concatenate([owner[sound[owner]], failed[where]])
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def learn(self, runs: list[str]) -> None:
        """Remember the tokens of new runs of text between single spaces."""
        split = [self.words.findall(r[1:] if r[:1] == START else " " + r.replace(KEPT_SPACE, " ")) for r in runs]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        tokens, owner = self.tokenize([w for words in split for w in words])
        begins = np.searchsorted(owner, np.cumsum(sizes)) + len(self.tokens)
        self.known.update(zip(runs, range(len(self.known), len(self.known) + len(runs))))
        self.tokens = np.concatenate([self.tokens, self.ids[tokens]])
        self.begins = np.concatenate([self.begins, begins])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and where each text's ids begin (one entry more than texts).

        A word never reaches over a space that stands alone between two other
        characters, so texts are cut there and each distinct run is split only once.
        """
        if len(self.known) > REMEMBERED:
            self.forget()
        runs, counts = [], []
        for text in texts:
            before = len(runs)
            for part in self.special_or_all.split(text or ""):
                if part in self.special:
                    runs.append(SPECIAL + part)
                elif part:
                    cut = SPACES.sub(lambda m: m[0].replace(" ", KEPT_SPACE), part).split(" ")
                    cut[0] = START + cut[0].replace(KEPT_SPACE, " ")
                    runs += cut
            counts.append(len(runs) - before)
        if new := set(runs).difference(self.known):
            self.learn(list(new))
        number = np.fromiter(map(self.known.__getitem__, runs), np.int64, len(runs))
        sizes = self.begins[number + 1] - self.begins[number]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.begins[number] - ends + sizes, sizes)
        return self.tokens[at], np.append(0, ends)[np.cumsum([0, *counts])]

    def forget(self) -> None:
        """Start the memory anew, with the special tokens only."""
        self.known = {SPECIAL + text: i for i, text in enumerate(self.special)}
        self.tokens = np.array(list(self.special.values()), np.int32)
        self.begins = np.arange(len(self.special) + 1)

    def decode(self, ids: list[int]) -> str:
        """Text of a token sequence; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition, built once per worker."""
    return Tokenizer(definition)


def _apply(df: DataFrame, path: str, column: str, to: str, kind: T.DataType, make) -> DataFrame:
    """Add column ``to``, made from ``column`` by ``make(tokenizer, values)`` in blocks of bounded size."""
    with open(path, encoding="utf-8") as f:
        source = df.sparkSession.sparkContext.broadcast(f.read())
    kept = [f for f in df.schema if f.name != to]
    schema = T.StructType([*kept, T.StructField(to, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizer(source.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                made = make(tok, rows.column(rows.schema.get_field_index(column)))
                columns = [rows.column(rows.schema.get_field_index(f.name)) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, made], names=schema.names)

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, path: str, text: str = "text", to: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` under the tokenizer file ``path`` as an array of integers.

    Strings of special tokens inside a text become their ids; a null text reads
    as empty and has no tokens. A column named as ``to`` is replaced.
    """

    def make(tok: Tokenizer, texts: pa.Array) -> pa.Array:
        found, begins = tok.encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(found, pa.int32()))

    return _apply(df, path, text, to, T.ArrayType(T.IntegerType()), make)


def decode(df: DataFrame, path: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text that the token ids in ``ids`` stand for; null ids read as none."""

    def make(tok: Tokenizer, values: pa.Array) -> pa.Array:
        return pa.array([tok.decode(v or []) for v in values.to_pylist()], pa.string())

    return _apply(df, path, ids, to, T.StringType(), make)
