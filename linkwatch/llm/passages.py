"""Find passages that repeat across documents, with compact windows.

Texts that share a run of SEED words also share the smallest of its GRAM-word grams.
That gram stays the same while the run moves on, until it leaves or a smaller one
enters: all consecutive runs with one smallest gram form a compact window, and the
windows of a text are few. Only runs in windows whose gram other texts hold as well
are looked at word by word, and these are matched by grouping equal ones, so a passage
that very many texts hold costs no more for each of them than one that two texts hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.llm.graph import components
from linkwatch.llm.tables import key_filter, maybe_in, stored
from linkwatch.llm.words import BY_SPACE, MULTIPLIER, blocks, mix, word_hashes

#: Words of a passage. Two are similar if at most 5 of their 46 shingles of 5 words differ (80 % of all are common).
PASSAGE = 50
#: So few shingles differ if WHOLE words in a row are equal, or PARTS words but for one place where either passage may have a word more.
WHOLE, PARTS = 45, 49
#: One of the two parts has at least this many words.
SEED = 25
GRAM = 15
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2**64))
SPANS = "array<struct<start: int, end: int>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class Runs:
    """The words of some texts in a row, with hashes of any run of them."""

    def __init__(self, texts: list[str | None]):
        self.words, self.bounds = word_hashes(texts, BY_SPACE)
        n = len(self.words)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.begin, self.end = self.bounds[self.owner], self.bounds[self.owner + 1]
        powers = np.cumprod(np.append(np.uint64(1), np.full(n, MULTIPLIER)))
        self.total = np.append(np.uint64(0), np.cumsum(self.words * powers[:n]))
        self.back = np.cumprod(np.append(np.uint64(1), np.full(n, INVERSE)))

    def hashes(self, at: np.ndarray | slice, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each place ``at``."""
        if isinstance(at, slice):
            return mix((self.total[size:] - self.total[: len(self.total) - size]) * self.back[: len(self.total) - size])
        return mix((self.total[at + size] - self.total[at]) * self.back[at])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive ``values``, of which there are at least as many."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def compact_windows(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """The windows of all texts of PASSAGE words or more: index of the text, smallest gram, and where the first and last run begin."""
    runs = Runs(texts)
    if len(runs.words) < PASSAGE:
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(len(runs.words) - SEED + 1)
    at = at[(at + SEED <= runs.end[at]) & (runs.end[at] - runs.begin[at] >= PASSAGE)]
    key, owner = smallest(runs.hashes(slice(None), GRAM), SEED - GRAM + 1)[at], runs.owner[at]
    new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))) if len(at) else at
    ends = np.append(new[1:], len(at))[: len(new)] - 1
    return owner[new], key[new].view(np.int64), at[new] - runs.begin[at[new]], at[ends] - runs.begin[at[new]]


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        for part in blocks(texts):
            owner, key, first, last = compact_windows(texts[part])
            yield _batch(key=key, node=nodes[part][owner], first=first.astype(np.int32), last=last.astype(np.int32))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Runs, np.ndarray, list[pa.Array]]]:
    """Runs, nodes and the further columns of blocks of texts."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for part in blocks(texts):
            rows = batch.slice(part.start, part.stop - part.start)
            yield Runs(texts[part]), rows.column(0).to_numpy(), rows.columns[2:]


def _flat(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of each list's items, and the items."""
    return lists.value_parent_indices().to_numpy(), lists.flatten()


def _inside(runs: Runs, lists: pa.Array, extra: int = 0) -> np.ndarray:
    """Which words lie between the two numbers of any item of their text's list, the second one plus ``extra`` excluded."""
    row, items = _flat(lists)
    change = np.zeros(len(runs.words) + 1, np.int64)
    np.add.at(change, runs.bounds[row] + items.field(0).to_numpy(), 1)
    np.add.at(change, runs.bounds[row] + items.field(1).to_numpy() + extra, -1)
    return np.cumsum(change)[:-1] > 0


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of WHOLE words of which each SEED words lie in a listed window."""
    for runs, nodes, (windows,) in _texts(batches):
        seeds = np.append(0, np.cumsum(_inside(runs, windows, 1)))
        need = WHOLE - SEED + 1
        at = np.arange(max(0, len(runs.words) - WHOLE + 1))
        at = at[(seeds[at + need] - seeds[at] == need) & (at + WHOLE <= runs.end[at])]
        yield _batch(key=runs.hashes(at, WHOLE).view(np.int64), node=nodes[runs.owner[at]], at=(at - runs.begin[at]).astype(np.int32))


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of SEED words in listed windows, the words next to them, a name of all words around them that a
    passage may hold (``around``), and a ``state`` that differs unless all texts are linked and covered nearby."""
    for runs, nodes, (windows, spans, label) in _texts(batches):
        at = np.flatnonzero(_inside(runs, windows, 1))
        free = np.append(0, np.cumsum(~_inside(runs, spans)))
        begin, end = runs.begin[at], runs.end[at]

        def bare(low, high):
            return free[np.clip(high, begin, end)] > free[np.clip(low, begin, end)]

        padded = np.concatenate([[0], runs.words, [0]]).astype(np.uint64).view(np.int64)
        before, after = at, at + SEED
        loose = bare(before - WHOLE, before - 1) | bare(before, after) | bare(after + 1, after + WHOLE)
        low, high = np.maximum(begin, at - SEED), np.minimum(end, after + SEED)
        around = mix((runs.total[high] - runs.total[low]) * runs.back[low] + (at - low).astype(np.uint64))
        yield _batch(
            key=runs.hashes(at, SEED).view(np.int64), node=nodes[runs.owner[at]], at=(at - begin).astype(np.int32),
            before=np.where(before > begin, padded[before], 0), after=np.where(after < end, padded[after + 1], 0),
            around=around.view(np.int64), state=np.where(loose, mix(nodes.view(np.uint64)).view(np.int64)[runs.owner[at]], label.to_numpy()[runs.owner[at]]),
        )


def _parted(span: int, width: int):
    """Mapper to the pairs of runs that meet at listed ends of runs and may belong to PARTS equal words.

    An item of the list names a run of SEED words, the ``side`` on which it ends (0: after it, 1: before it) and
    the words left out there (``gap``), of which the ``word`` is given (0: none). The run on that side may be
    ``long`` words or up to ``span`` - 1 more. These lengths are taken ``width`` at a time: a pair has the words
    that all of them share. With a ``width`` of 1, equal pairs of a text count where they stand first.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, nodes, (places,) in _texts(batches):
            row, items = _flat(places)
            place, sides, gaps, states, least = (items.field(i).to_numpy() for i in range(5))
            at, found = runs.bounds[row] + place, []
            for side, gap in ((0, 0), (0, 1), (1, 0), (1, 1)):
                of_side = (sides == side) & (gaps == gap)
                for long in range(SEED, WHOLE, width):
                    here = of_side & (least <= long) & (long < least + span)
                    own, state = at[here], states[here]
                    cut = own - gap if side else own + SEED
                    short = PARTS - long - width + 1
                    left, right = (short, long) if side else (long, short)
                    fits = (cut - left >= runs.begin[own]) & (cut + gap + right <= runs.end[own])
                    to, run = cut[fits], own[fits]
                    key = mix(runs.hashes(to - left, left) ^ mix(runs.hashes(to + gap, right) + np.uint64(left)))
                    word = runs.words[to] if gap else np.zeros(len(to), np.uint64)
                    found.append((key, run, word, state[fits], *(np.full(len(to), n, np.int32) for n in (side, gap, left, right, long))))
            key, run, word, state, *numbers = (np.concatenate(c) for c in zip(*found))
            if width == 1:
                first = np.unique(mix(key + mix(word + mix(runs.owner[run].astype(np.uint64)))), return_index=True)[1]
                key, run, word, state, *numbers = (c[first] for c in (key, run, word, state, *numbers))
            yield _batch(key=key.view(np.int64), node=nodes[runs.owner[run]], word=word.view(np.int64), state=state, at=(run - runs.begin[run]).astype(np.int32),
                         **dict(zip(("side", "gap", "left", "right", "long"), numbers)))

    return pairs


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that overlap, touch or have one changed word between them as one, in order."""
    for batch in batches:
        merged = []
        for spans in batch.column(1):
            start, end = (np.array(spans.values.field(i)) for i in (0, 1))
            order = np.argsort(start, kind="stable")
            start, end = start[order], np.maximum.accumulate(end[order])
            new = np.flatnonzero(np.append(True, start[1:] > end[:-1] + 1))
            merged.append([{"start": a, "end": b} for a, b in zip(start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist())])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(merged, SPAN_TYPE), batch.column(2)], names=["node", "spans", "label"])


def _shared(rows: DataFrame, name: str, *differ: str) -> DataFrame:
    """The ``rows`` whose ``key`` stands in several texts, and with several values of each of ``differ``, with the smallest of these texts (``low``)."""
    several = F.expr(" and ".join(f"min({c}) != max({c})" for c in ("node", *differ)))
    met = stored(rows.groupBy("key").agg(F.min("node").alias("low"), several.alias("several")).where("several").drop("several"), f"{name}-keys")
    return maybe_in(rows, F.col("key"), key_filter(met, F.col("key"))).where("maybe_in").drop("maybe_in").join(met, "key")


def _spans(found: DataFrame) -> DataFrame:
    """The merged ``spans`` of each ``node``, and the smallest text that shares one (``label``)."""
    return found.groupBy("node").agg(F.collect_list(F.struct("start", "end")).alias("spans"), F.min("low").alias("label")).mapInArrow(_merged, f"node long, spans {SPANS}, label long")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``copies``, ``links``, ``first_id`` and ``spans``.

    Two texts are linked if they hold similar passages of 50 words: 45 words in a row
    are equal, or 49 but for one place where a word is replaced, added or missing. At
    most 5 of the 46 shingles of 5 words then differ. Texts linked directly or through
    others form a class. ``links`` is the number of other texts in the class and
    ``first_id`` the smallest key among them; a text without links has 0 and null. ``spans``
    are the words (from 0, end exclusive) of all such passages; one that its text
    repeats, and that no other text holds unchanged, is marked where it stands first.
    ``copies`` counts the rows with the same text. Null texts and texts below 50 words have no passages.
    """
    read = docs.select(F.col(key).alias("own_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    names = stored(read.groupBy("node").agg(F.min("own_id").alias("least_id"), F.count("*").alias("copies")), "texts")

    # Most windows stand in one text only: those are gone before any text is looked at again.
    windows = stored(read.select("node", "text").mapInArrow(_windows, "key long, node long, first int, last int"), "windows")
    listed = stored(_shared(windows, "window").groupBy("node").agg(F.collect_set(F.struct("first", "last")).alias("windows")), "members")
    near = maybe_in(read.select("node", "text"), F.col("node"), key_filter(listed, F.col("node"))).where("maybe_in")
    texts = stored(near.groupBy("node").agg(F.first("text").alias("text")).join(listed, "node"), "candidates")

    whole = stored(texts.mapInArrow(_whole, "key long, node long, at int"), "runs")
    whole = stored(_shared(whole, "run").select("node", "low", F.col("at").alias("start"), (F.col("at") + WHOLE).alias("end")), "equal")
    spans = stored(_spans(whole), "spans")

    # Parts of a passage matter where texts that share one go on differently, unless all are linked and covered already.
    none = F.array().cast(SPANS)
    known = texts.join(spans, "node", "left").select("node", "text", "windows", F.coalesce("spans", none).alias("spans"), F.coalesce("label", "node").alias("label"))
    known = stored(known, "known")
    # Runs of words, and the ways to part them, take many times the room of their texts: they are worked out twice, not written.
    seeds = known.mapInArrow(_seeds, "key long, node long, at int, before long, after long, around long, state long")
    ends = seeds.groupBy("key").agg(F.expr("min(before) != max(before)").alias("begins"), F.expr("min(after) != max(after)").alias("ends"),
                                    F.expr("min(node) != max(node) and min(state) != max(state)").alias("open"))
    ends = stored(ends.where("open and (begins or ends)").drop("open"), "ends")
    places = maybe_in(seeds.select("key", "around", "node", "at", "state"), F.col("key"), key_filter(ends, F.col("key"))).where("maybe_in")
    # Texts with the same words all around are linked and covered there: one of them finds what the others would.
    places = places.groupBy("key", "around").agg(F.min(F.struct("node", "at", "state")).alias("place")).select("key", "place.*").join(ends, "key")
    sides = F.expr("filter(array(struct(0 side, 0 gap), struct(0 side, 1 gap), struct(1 side, 0 gap), struct(1 side, 1 gap)), s -> if(s.side = 0, ends, begins))")
    parted = places.select("node", "at", "state", F.explode(sides).alias("s")).select("node", "at", "state", "s.side", "s.gap", F.lit(SEED).alias("long"))
    # Few runs go on alike behind the place where they part, so the many ways to share PARTS words are narrowed down step by step.
    span = WHOLE - SEED
    for name, width in (("nearby", span), ("closer", 5), ("similar", 1)):
        places = parted.groupBy("node").agg(F.array_sort(F.collect_set(F.struct("at", "side", "gap", "state", "long"))).alias("places"))
        form = "key long, node long, word long, state long, at int, side int, gap int, left int, right int, long int"
        parts = texts.select("node", "text").join(stored(places, f"{name}-places"), "node").mapInArrow(_parted(span, width), form)
        parted, span = stored(_shared(parts, name, "word", "state"), name), width
    parted = parted.withColumn("cut", F.expr(f"if(side = 0, at + {SEED}, at - gap)"))
    # Of the runs that meet at one place, the longest on either side cover all others.
    parts = parted.groupBy("node", "cut", "gap").agg(F.min("low").alias("low"), F.max("left").alias("left"), F.max("right").alias("right"))
    parts = parts.select("node", "low", F.expr("inline(array(struct(cut - left as start, cut as end), struct(cut + gap as start, cut + gap + right as end)))"))

    links = whole.select("node", "low").unionAll(parted.select("node", "low")).distinct().toDF("a", "b")
    classes = stored(components(links).join(names, "node"), "classes")
    least = F.min(F.struct(F.isnull("least_id").alias("unnamed"), "least_id", "node")).alias("least")
    classes = classes.select("node", "component", "least_id").join(classes.groupBy("component").agg((F.count("*") - 1).alias("links"), least), "component")
    others = classes.where("node != least.node").groupBy("component").agg(F.min("least_id").alias("other_id"))
    classes = classes.join(others, "component").selectExpr("node", "links", "if(node = least.node, other_id, least.least_id) first_id")
    merged = _spans(spans.select("node", F.col("label").alias("low"), F.explode("spans").alias("s")).select("node", "low", "s.start", "s.end").unionAll(parts))
    rows = read.select("own_id", "node").join(names.select("node", "copies"), "node").join(classes.join(merged, "node"), "node", "left")
    return rows.select(F.col("own_id").alias(key), "copies", F.coalesce("links", F.lit(0)).cast("long").alias("links"), "first_id", F.coalesce("spans", none).alias("spans"))
