"""Find benchmark texts inside a corpus with a stored positional inverted index.

The corpus is indexed in segments of bounded size. One row of the index is one
segment: its distinct terms in order, and for each term the places where it
stands. A search takes each window of a benchmark text, starts from the places
of its rarest term in the segment, and keeps those whose other terms, from rare
to frequent, stand at their own offsets. Segments need nothing from each other,
so neither indexing nor searching shuffles postings, and a frequent term is
spread over all segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwatch.llm.tables import numbered, stored, without
from linkwatch.llm.words import BY_PUNCTUATION, blocks, word_hashes

WINDOW = 10
#: Places left free between two documents of a segment, so that no match runs from one into the next.
GAP = 64
#: Words of benchmark text that one pass over the index searches for; the broadcast block is 16 bytes a word.
BLOCK_WORDS = 2_000_000

FOUND = "segment long, place int, items array<string>, near_items array<string>, spans array<struct<start: int, end: int>>"
ARROW_FOUND = pa.schema([
    ("segment", pa.int64()), ("place", pa.int32()), ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the positional index of all words of ``text`` and return it, one row per segment.

    Columns: ``segment``; ``keys``, ``starts`` and ``lengths`` (each document's
    key, first place and number of words); ``terms`` (sorted 64-bit word hashes),
    ``term_starts`` and ``postings`` (places, term after term), the last three as
    little-endian bytes. A null or empty text is listed with no words.
    """
    schema = T.StructType([
        T.StructField("segment", T.LongType()),
        T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
        T.StructField("starts", T.ArrayType(T.IntegerType())),
        T.StructField("lengths", T.ArrayType(T.IntegerType())),
        T.StructField("terms", T.BinaryType()),
        T.StructField("term_starts", T.BinaryType()),
        T.StructField("postings", T.BinaryType()),
    ])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for part in blocks(texts, 1 << 22):
                words, bounds = word_hashes(texts[part], BY_PUNCTUATION)
                lengths = np.diff(bounds)
                starts = bounds[:-1] + GAP * np.arange(len(lengths))
                places = np.arange(len(words)) + np.repeat(starts - bounds[:-1], lengths)
                order = np.argsort(words, kind="stable")
                words = words[order]
                first = np.flatnonzero(np.diff(words, prepend=~words[:1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), keys.slice(part.start, len(lengths))),
                        pa.array([starts.astype(np.int32)], pa.list_(pa.int32())),
                        pa.array([lengths.astype(np.int32)], pa.list_(pa.int32())),
                        pa.array([words[first].tobytes()], pa.binary()),
                        pa.array([np.append(first, len(words)).astype(np.int32).tobytes()], pa.binary()),
                        pa.array([places[order].astype(np.int32).tobytes()], pa.binary()),
                    ],
                    names=schema.names,
                )
                number += 1

    return stored(docs.select(key, text).mapInArrow(segments, schema), "postings")


class Segment:
    """Postings of one segment as one sorted list of (term number, place) pairs."""

    def __init__(self, terms: bytes, term_starts: bytes, postings: bytes) -> None:
        self.terms = np.frombuffer(terms, np.uint64)
        self.starts = np.frombuffer(term_starts, np.int32).astype(np.int64)
        self.places = np.frombuffer(postings, np.int32).astype(np.int64)
        self.pairs = (np.repeat(np.arange(len(self.terms)), np.diff(self.starts)) << 32) | self.places

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Term number of each word hash, -1 where the segment lacks it."""
        at = np.minimum(np.searchsorted(self.terms, words), max(0, len(self.terms) - 1))
        return np.where(self.terms[at] == words, at, -1) if len(self.terms) else np.full(len(words), -1)

    def match(self, windows: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of ``windows`` (rows of term numbers): window row and place of its first term.

        Each term may stand up to ``slop`` places off its own offset; 0 finds exact phrases.
        """
        counts = np.diff(self.starts)[windows]
        ranks = np.argsort(counts, axis=1, kind="stable")
        rows = np.arange(len(windows))
        rarest = windows[rows, ranks[:, 0]]
        n = counts[rows, ranks[:, 0]]
        row = np.repeat(rows, n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        begin = self.places[self.starts[rarest][row] + nth] - ranks[row, 0]
        for k in range(1, windows.shape[1]):
            offset = ranks[row, k]
            wanted = (windows[row, offset] << 32) + begin + offset
            at = np.minimum(np.searchsorted(self.pairs, wanted - slop), len(self.pairs) - 1)
            keep = (self.pairs[at] >= wanted - slop) & (self.pairs[at] <= wanted + slop)
            row, begin = row[keep], begin[keep]
        return row, begin


def _windows(bounds: np.ndarray, window: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By window length: item number and first word of every window of the items."""
    found: dict[int, list[tuple[int, int]]] = {}
    for item, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        size = min(window, b - a)
        if size:
            found.setdefault(size, []).extend((item, at) for at in range(a, b - size + 1))
    return {size: tuple(np.array(x, np.int64).T) for size, x in found.items()}


def _search(block, window: int, slop: int):
    """Function for mapInArrow that searches segments for one broadcast block of items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, bounds = block.value
        ids = np.array(ids, object)
        windows = _windows(bounds, window)
        for batch in batches:
            for number, starts, lengths, *postings in zip(*(c.to_pylist() for c in batch.columns)):
                segment, starts, lengths = Segment(*postings), np.array(starts), np.array(lengths)
                if not len(segment.places):
                    continue
                terms = segment.numbers(words)
                size = int(starts[-1] + lengths[-1]) + 1
                cover, pairs = np.zeros(size + WINDOW + 1, np.int32), {0: [], slop: []}
                for length, (items, firsts) in windows.items():
                    grid = terms[firsts[:, None] + np.arange(length)]
                    there = np.flatnonzero((grid >= 0).all(axis=1))
                    for off in pairs if len(there) else ():
                        row, begin = segment.match(grid[there], off)
                        document = np.searchsorted(starts, begin + (0 if off == 0 else length // 2), side="right") - 1
                        pairs[off].append(np.stack([document, items[there][row]], axis=1))
                        if off == 0:
                            np.add.at(cover, begin, 1)
                            np.add.at(cover, begin + length, -1)
                exact = np.unique(np.concatenate(pairs[0] or [np.zeros((0, 2), np.int64)]), axis=0)
                near = np.unique(np.concatenate(pairs[slop] or [np.zeros((0, 2), np.int64)]), axis=0)
                hit = np.cumsum(cover) > 0
                edges = np.flatnonzero(np.diff(hit, prepend=False))
                spans = edges.reshape(-1, 2)
                owner = np.searchsorted(starts, spans[:, 0], side="right") - 1
                rows = []
                for document in np.union1d(exact[:, 0], near[:, 0]).tolist():
                    own = spans[owner == document] - starts[document]
                    rows.append({
                        "segment": number, "place": document,
                        "items": ids[exact[exact[:, 0] == document, 1]].tolist(),
                        "near_items": ids[near[near[:, 0] == document, 1]].tolist(),
                        "spans": [{"start": a, "end": b} for a, b in own.tolist()],
                    })
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=ARROW_FOUND)

    return search


def _item_blocks(items: DataFrame, key: str, text: str) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """The items in blocks of about BLOCK_WORDS words: their ids as text, word hashes and bounds."""
    ids, texts, size = [], [], 0
    for row in items.select(F.coalesce(F.col(key).cast("string"), F.lit("")), text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "") // 2
        if size >= BLOCK_WORDS:
            yield ids, *word_hashes(texts, BY_PUNCTUATION)
            ids, texts, size = [], [], 0
    if ids:
        yield ids, *word_hashes(texts, BY_PUNCTUATION)


def search(index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW, slop: int = 2) -> DataFrame:
    """Documents of ``index`` with the passages they share with ``items``.

    A passage is any ``window`` consecutive words of an item; an item of fewer
    words, but not none, is one passage. One row per indexed document, clean ones
    included: ``segment`` and ``place`` (where the index holds it), ``key``,
    ``n_words``, ``items`` (ids, as text, of items with a passage standing in the
    document word for word), ``near_items`` (ids of items with a passage whose
    words all stand within ``slop`` words of their own place) and ``spans`` (the
    words covered by exact passages, counted from 0, end exclusive). An item
    without id has the empty text as id; without items every document is clean.
    """
    context = index.sparkSession.sparkContext
    listed = index.select("segment", F.posexplode(F.arrays_zip("keys", "lengths")).alias("place", "d")).select(
        "segment", "place", F.col("d.keys").alias("key"), F.col("d.lengths").cast("long").alias("n_words")
    )
    found = index.sparkSession.createDataFrame([], FOUND)
    for block in _item_blocks(items, key, text):
        postings = index.select("segment", "starts", "lengths", "terms", "term_starts", "postings")
        found = found.unionAll(postings.mapInArrow(_search(context.broadcast(block), window, slop), FOUND))
    merged = found.groupBy("segment", "place").agg(
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items", "spans"))
    )
    empty = {c: F.coalesce(c, F.array().cast(merged.schema[c].dataType)) for c in ("items", "near_items", "spans")}
    return listed.join(merged, ["segment", "place"], "left").withColumns(empty)


def covered(spans: str) -> Column:
    """Number of words inside any of the sorted ``spans``; overlaps count once."""
    return F.expr(f"""aggregate({spans}, named_struct('n', 0L, 'upto', 0),
        (a, s) -> named_struct('n', a.n + greatest(0, s.end - greatest(s.start, a.upto)), 'upto', greatest(a.upto, s.end)), a -> a.n)""")


def drop_contaminated(docs: DataFrame, items: DataFrame, place: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``items``, each judged by its own text; columns stay as they are.

    With ``place``, which tells rows apart whenever ``docs`` is read, no copy of ``docs`` is written.
    """
    rows = numbered(docs, "doc_id", place)
    return without(rows, "own_row", search(build_index(rows, "own_row"), items, slop=0).where(F.size("items") > 0).select("key")).drop("own_row")
