"""SentencePiece encoding and decoding for merge-type vocabularies.

Each pair of adjacent symbols that makes up a piece waits in an agenda, ordered by
the piece's score and then from left to right. The first pair is joined and the
new symbol meets its neighbours, until no pair is left. The agendas of short parts
of texts run side by side in numpy, that of a long part is a heap. What no piece
covers becomes bytes.

Pieces hold white space only at their start, so a text is cut before each run of
it, and each distinct part is encoded once. Parts that are new in an Arrow batch
also go to the sentencepiece library, whose ids count if the two ever differ.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Stands for a space in pieces.
SPACE = "▁"
#: A lone surrogate, which no text holds, marks spaces that follow another space.
MORE_SPACE = "\ud800"
SPACES = re.compile("  +")
#: Characters of text parts that a worker remembers before it starts over.
REMEMBERED = 4_000_000
#: Characters from which on a part gets an agenda of its own.
LONG = 200
#: Rows that are encoded together.
ROWS = 500
#: Number of code points; symbols from here on are pieces, those below are characters without a piece.
CODES = 0x110000


class Pieces:
    """Encoder and decoder for the content of a SentencePiece model file.

    The model must be of the merge type and leave texts as they are, except that
    it puts a space in front.
    """

    def __init__(self, model: bytes) -> None:
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        names = {i: library.id_to_piece(i) for i in every if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        if library.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE * 2}a{SPACE}" or any(SPACE in name.lstrip(SPACE) for name in names.values()):
            raise ValueError("the model changes texts, or has pieces with a space behind other characters")
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.letters = np.arange(CODES)
        self.symbols = symbols = {name: CODES + i for i, name in names.items()}
        for name, symbol in symbols.items():
            if len(name) == 1:
                self.letters[ord(name)] = symbol
        half = lambda part: symbols.get(part, ord(part) if len(part) == 1 else None)
        pairs = sorted(
            (self.key(half(name[:k]), half(name[k:])), symbol)
            for name, symbol in symbols.items() for k in range(1, len(name))
            if half(name[:k]) is not None and half(name[k:]) is not None
        )
        self.pair_keys, self.pair_symbols = np.array([*pairs, (np.iinfo(np.int64).max, 0)]).T
        # Place of each piece in the order of scores, equal scores sharing one; the last place stands for "no piece".
        self.places = np.append(np.unique([-library.get_score(i) for i in every], return_inverse=True)[1], len(every))
        self.by_name = {name: int(self.places[i]) for i, name in names.items()}
        self.none = CODES + len(every)
        self.texts = [names[i].replace(SPACE, " ").encode() if i in names else b"" for i in every]
        self.texts[library.unk_id()] = library.decode([library.unk_id()]).encode()
        for b, i in enumerate(self.byte_ids):
            if i != library.unk_id():
                self.texts[i] = bytes([b])
        self.forget()

    @staticmethod
    def key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        """One number for a pair of symbols."""
        return left * (2 * CODES) + right

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair makes up, or ``none``."""
        keys = self.key(left, right)
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_symbols[at], self.none)

    def merge(self, parts: list[str]) -> list[bytes]:
        """Ids of each part as 32-bit numbers; every round joins the first pair of each part's agenda."""
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), np.int64, len(parts)))
        symbols, done = self.letters[codes], []
        last = np.diff(owner, append=-1) != 0
        pairs = np.where(last, self.none, self.joined(symbols, np.roll(symbols, -1)))
        while len(owner):
            place = self.places[pairs - CODES]
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            first = np.minimum.reduceat(place, begins)
            if (over := first == self.places[-1]).any():
                over = np.repeat(over, np.diff(begins, append=len(owner)))
                done.append((owner[over], symbols[over]))
                owner, symbols, pairs, place = owner[~over], symbols[~over], pairs[~over], place[~over]
                first = first[first != self.places[-1]]
                begins = np.flatnonzero(np.diff(owner, prepend=-1))
            at = np.flatnonzero(place == np.repeat(first, np.diff(begins, append=len(owner))))
            at = at[np.diff(owner[at], prepend=-1) != 0]
            symbols[at] = pairs[at]
            stays = np.ones(len(owner), bool)
            stays[at + 1] = False
            owner, symbols, pairs = owner[stays], symbols[stays], pairs[stays]
            at -= np.arange(len(at))
            near = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(near + 1, len(owner) - 1)
            alone = (owner[near] != owner[after]) | (near == after)
            pairs[near] = np.where(alone, self.none, self.joined(symbols[near], symbols[after]))
        owner, symbols = map(np.concatenate, zip(*done))
        order = np.argsort(owner, kind="stable")
        return self.coded(symbols[order], np.bincount(owner, minlength=len(parts)))

    def merge_long(self, part: str) -> bytes:
        """What ``merge`` gives for one part, in time that hardly grows faster than its length."""
        places, size = self.by_name, len(part)
        ends, begins = list(range(1, size + 1)), list(range(-1, size))
        agenda = [(places[pair], i, i + 1, i + 2) for i in range(size - 1) if (pair := part[i : i + 2]) in places]
        heapify(agenda)
        while agenda:
            _, start, middle, end = heappop(agenda)
            if ends[start] != middle or ends[middle] != end:
                continue  # one of the two has been joined with another meanwhile
            ends[start], ends[middle], begins[end] = end, 0, start
            if start and (pair := part[begins[start] : end]) in places:
                heappush(agenda, (places[pair], begins[start], start, end))
            if end < size and (pair := part[start : ends[end]]) in places:
                heappush(agenda, (places[pair], start, end, ends[end]))
        found = [part[a:b] for a, b in enumerate(ends) if b]
        return self.coded(np.array([self.symbols.get(f) or ord(f) for f in found]), np.array([len(found)]))[0]

    def coded(self, symbols: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The ids of parts of so many symbols each; characters without a piece become the ids of their bytes."""
        bare = symbols < CODES
        spelled = [[self.byte_ids[b] for b in chr(c).encode("utf-8", "replace")] for c in symbols[bare].tolist()]
        counts = np.ones(len(symbols), np.int64)
        counts[bare] = [len(s) for s in spelled]
        ids = np.repeat(symbols - CODES, counts).astype(np.int32)
        ids[np.repeat(bare, counts)] = [i for s in spelled for i in s]
        ends = 4 * np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(sizes))]
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def learn(self, parts: list[str]) -> None:
        """Encode new parts, check them against the library and remember their ids."""
        parts.sort(key=len)
        short = bisect_left(parts, LONG, key=len)
        spelled = [SPACE + part.replace(MORE_SPACE, SPACE) for part in parts]
        ours = (self.merge(spelled[:short]) if short else []) + [self.merge_long(part) for part in spelled[short:]]
        theirs = self.library.encode([part.replace(MORE_SPACE, " ") for part in parts], num_threads=1)
        if parts and not parts[0]:
            theirs[0] = np.frombuffer(ours[0], np.int32).tolist()  # the library has no ids for an empty text, but a text can end in a space
        raw, ends = np.fromiter(chain.from_iterable(theirs), np.int32).tobytes(), [0, *accumulate(4 * len(ids) for ids in theirs)]
        if raw != b"".join(ours) or ends[1:] != [*accumulate(map(len, ours))]:
            ours = [raw[a:b] for a, b in pairwise(ends)]
        self.known.update(zip(parts, ours))
        self.size += sum(map(len, parts))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids begin (one entry more than texts)."""
        if self.size > REMEMBERED:
            self.forget()
        cut = [self.cut(t) if t else [] for t in texts]
        if new := set(chain.from_iterable(cut)).difference(self.known):
            self.learn(list(new))
        coded = [b"".join(map(self.known.__getitem__, parts)) for parts in cut]
        return np.frombuffer(b"".join(coded), np.int32), np.cumsum([0, *(len(c) // 4 for c in coded)])

    @staticmethod
    def cut(text: str) -> list[str]:
        """Parts of a text, each without the first of the spaces in front of it."""
        text = text.replace(SPACE, " ")
        if text[0] == " " or "  " in text:
            text = SPACES.sub(lambda m: " " + MORE_SPACE * (len(m[0]) - 1), " " + text)[1:]
        return text.split(" ")

    def forget(self) -> None:
        """Start the memory of parts anew."""
        self.known: dict[str, bytes] = {}
        self.size = 0

    def decode(self, ids: list[int]) -> str:
        """Text of a sequence of ids, without the space that encoding puts in front."""
        try:
            return b"".join(map(self.texts.__getitem__, ids)).decode().removeprefix(" ")
        except UnicodeDecodeError:
            return self.library.decode(ids)


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """The encoder of a model, built once per worker."""
    return Pieces(model)


def _apply(df: DataFrame, path: str, column: str, to: str, kind: T.DataType, make) -> DataFrame:
    """Add column ``to``, made from ``column`` by ``make(encoder, values)`` a slice of each Arrow batch at a time."""
    with open(path, "rb") as f:
        model = df.sparkSession.sparkContext.broadcast(f.read())
    kept = [f for f in df.schema if f.name != to]
    schema = T.StructType([*kept, T.StructField(to, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pieces(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                values = {name: rows.column(i) for i, name in enumerate(rows.schema.names)}
                yield pa.RecordBatch.from_arrays([*(values[f.name] for f in kept), make(encoder, values[column])], names=schema.names)

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, path: str, text: str = "text", to: str = "ids") -> DataFrame:
    """Add the piece ids of ``text`` under the model file at ``path``, a path of the driver, as an array of integers.

    No ids for the begin or end of a text are added, and names of such ids inside
    a text are ordinary text. A null or empty text has no ids. A column named as
    ``to`` is replaced.
    """

    def make(encoder: Pieces, texts: pa.Array) -> pa.Array:
        ids, begins = encoder.encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids, pa.int32()))

    return _apply(df, path, text, to, T.ArrayType(T.IntegerType()), make)


def decode(df: DataFrame, path: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text that the piece ids in ``ids`` stand for; null ids read as none."""

    def make(encoder: Pieces, values: pa.Array) -> pa.Array:
        return pa.array([encoder.decode(v or []) for v in values.to_pylist()], pa.string())

    return _apply(df, path, ids, to, T.StringType(), make)
