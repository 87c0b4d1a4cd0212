"""Near duplicates by MinHash: one-permutation hashing with optimal densification, banded buckets, star-shaped candidates.

Documents with the same shingle set are one node from the start. In each bucket
only the pairs of its smallest node with every other node are compared (a star),
on their full sets. Buckets whose nodes are then still in several components are
compared further in tiles of bounded size, so that no link is lost, and only
links leave a tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwatch.llm.graph import components
from linkwatch.llm.tables import key_filter, maybe_in, numbered, stored, without
from linkwatch.llm.words import BY_SPACE, blocks, mix, shingles, word_hashes

BANDS, ROWS = 32, 8
BINS = BANDS * ROWS
#: Nodes of one side of a tile, and members compared with their star's centre in one task.
TILE = 1000
#: For each bin the order in which it looks for a filled bin to copy.
DETOURS = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One-permutation MinHash of each sorted, non-empty set of 64-bit hashes: one row of BINS values.

    The hash range is cut into BINS equal bins; the smallest hash in each is its
    value. An empty bin copies the first filled one of its own random order.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    bins = ((values >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(owner * BINS + bins, prepend=-1))
    filled, made = np.zeros((len(sets), BINS), bool), np.zeros((len(sets), BINS), np.uint64)
    filled[owner[first], bins[first]] = True
    made[owner[first], bins[first]] = values[first]
    row, gap = np.nonzero(~filled)
    for step in range(BINS):
        if not len(row):
            break
        source = DETOURS[gap, step]
        there = filled[row, source]
        made[row[there], gap[there]] = made[row[there], source[there]]
        row, gap = row[~there], gap[~there]
    return made


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band of each sketch; bands never share a key on purpose."""
    grid = mix(sketches).reshape(len(sketches), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), grid.shape[:2])
    for k in range(ROWS):
        key = mix(key ^ grid[:, :, k])
    return key


def _sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    return [s for part in blocks(texts) for s in shingles(*word_hashes(texts[part], BY_SPACE), words)]


def fingerprint(found: np.ndarray) -> int:
    """64-bit name of a shingle set, the same for equal sets."""
    return int(mix(np.array([np.add.reduce(mix(found)) ^ np.uint64(len(found))]))[0].view(np.int64))


def signatures(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Per row its ``key``, ``n_shingles``, ``node`` (fingerprint of its set, null without shingles) and bucket keys ``bands``."""
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("n_shingles", T.LongType()),
                           T.StructField("node", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in blocks(texts):
                sets = _sets(texts[part], words)
                full = [i for i, s in enumerate(sets) if len(s)]
                bands: list[np.ndarray | None] = [None] * len(sets)
                for i, keys in zip(full, band_keys(sketch([sets[i] for i in full])).view(np.int64) if full else ()):
                    bands[i] = keys
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.start, len(sets)),
                        pa.array(map(len, sets), pa.int64()),
                        pa.array([fingerprint(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    names=schema.names,
                )

    return docs.select(key, text).mapInArrow(sign, schema)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets share at least ``percent`` % of their union."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both * 100 >= percent * (len(a) + len(b) - both)


def _star(words: int, percent: int):
    """Function for groups of one centre (where ``side`` is 0) and some of its members: returns the links found."""

    def compare(rows: pa.Table) -> pa.Table:
        nodes, sides, sets = rows["node"].to_pylist(), rows["side"].to_pylist(), _sets(rows["text"].to_pylist(), words)
        centre = sides.index(0)
        links = [n for n, side, s in zip(nodes, sides, sets) if side and similar(sets[centre], s, percent)]
        return pa.table({"a": pa.array([nodes[centre]] * len(links), pa.int64()), "b": pa.array(links, pa.int64())})

    return compare


def _tile(words: int, percent: int):
    """Function for groups of two chunks of one bucket: returns links between nodes of different components.

    A pair is left to the first band in which it meets, and its sketches must
    agree in a share of bins that true links fall short of only by chance below
    one in a million.
    """
    least = BINS * percent / 100 - 5 * np.sqrt(BINS * percent / 100 * (1 - percent / 100))

    def compare(rows: pa.Table) -> pa.Table:
        nodes, parts, sides = (rows[c].to_numpy() for c in ("node", "component", "side"))
        sets = _sets(rows["text"].to_pylist(), words)
        sizes = np.array([len(s) for s in sets])
        sketches = sketch(sets)
        bands, own = band_keys(sketches).view(np.int64), rows["bucket"][0].as_py()
        short = sketches.astype(np.uint16)
        links, joined = [], {}

        def root(x: int) -> int:
            while x in joined:
                x = joined[x]
            return x

        left, right = np.flatnonzero(sides == sides.min()), np.flatnonzero(sides == sides.max())
        for i in left.tolist():
            others = right[(parts[right] != parts[i]) & (nodes[right] != nodes[i])]
            if sides[i] == sides.max():
                others = others[others > i]
            others = others[np.minimum(sizes[others], sizes[i]) * 100 >= percent * np.maximum(sizes[others], sizes[i])]
            others = others[(short[others] == short[i]).sum(axis=1) >= least]
            same = bands[others] == bands[i]
            others = others[bands[i][same.argmax(axis=1)] == own] if len(others) else others
            for j in others.tolist():
                a, b = root(int(parts[i])), root(int(parts[j]))
                if a != b and similar(sets[i], sets[j], percent):
                    joined[a] = b
                    links.append((int(nodes[i]), int(nodes[j])))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents whose sets of ``words``-word shingles share at least ``percent`` %
    of their union are linked; ``component_id`` is the smallest key among all
    that links reach. A text of fewer words is one shingle; a text without words,
    null included, is linked with nothing. Rows without key join groups but only
    name one when no row of it has a key. One row of each group is ``kept``.
    """
    rows = numbered(docs.select(key, F.col(text).alias("own_text")), key)
    found = row_groups(rows, "own_row", "own_text", words, percent)
    return found.select(F.col("own_row.id").alias(key), "n_shingles", F.col("component_id.id").alias("component_id"), "kept")


def row_groups(docs: DataFrame, key: str, text: str, words: int = 5, percent: int = 80) -> DataFrame:
    """``near_groups`` for a ``key`` that is never null nor repeated."""
    spark = docs.sparkSession
    signed = stored(signatures(docs, key, text, words), "signatures")
    nodes = stored(signed.where("node is not null").groupBy("node").agg(F.min(key).alias("own_id"), F.first("bands").alias("bands")), "nodes")

    members = nodes.select("node", F.explode("bands").alias("bucket"))
    stars = members.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("members")).where("members > 1")
    members = maybe_in(members, F.col("bucket"), key_filter(stars, F.col("bucket"))).where("maybe_in").drop("maybe_in")
    members = stored(members.join(stars, "bucket"), "buckets")

    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", F.col("own_id"))
    near = maybe_in(docs.select(F.col(key).alias("own_id"), F.col(text).alias("text")), F.col("own_id"), key_filter(wanted, F.col("own_id")))
    near = near.where("maybe_in").withColumn("text", F.coalesce("text", F.lit("")))
    texts = near.join(wanted.withColumnRenamed("own_id", "wanted_id"), F.col("own_id").eqNullSafe(F.col("wanted_id")))
    texts = stored(texts.groupBy("node").agg(F.first("text").alias("text")), "candidates")

    pairs = members.where("node != centre").select("centre", "node").distinct()
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(64)))
    centres = pairs.select("centre", "part").distinct().select("centre", "part", F.col("centre").alias("node"), F.lit(0).alias("side"))
    groups = pairs.select("centre", "part", "node", F.lit(1).alias("side")).unionAll(centres).join(texts, "node")
    links = stored(groups.groupBy("centre", "part").applyInArrow(_star(words, percent), "a long, b long"), "links")
    reached = components(links)

    placed = members.join(reached, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"), "members")
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("bucket")
    chunks = F.ceil(F.col("members") / TILE).cast("int")
    chunk = F.pmod(F.xxhash64("node"), chunks).cast("int")
    tiles = placed.join(split, "bucket").withColumn("side", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    tiles = tiles.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).join(texts, "node")
    rest = tiles.groupBy("bucket", "low", "high").applyInArrow(_tile(words, percent), "a long, b long")
    reached = stored(components(links.unionAll(rest)), "components")

    named = nodes.select("node", "own_id").join(reached, "node").groupBy("component").agg(F.min("own_id").alias("component_id"))
    of_node = nodes.select("node", "own_id").join(reached, "node", "left").join(named, "component", "left")
    of_node = of_node.select("node", F.when(F.col("component").isNull(), F.col("own_id")).otherwise(F.col("component_id")).alias("component_id"))
    found = signed.where("node is not null").drop("bands").join(of_node, "node")
    lone = signed.where("node is null").drop("bands").withColumn("component_id", F.col(key))
    return found.unionByName(lone).select(key, "n_shingles", "component_id", F.col(key).eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, place: Column | None = None) -> DataFrame:
    """One document of each group of near copies (the one with the smallest ``doc_id``); columns stay as they are.

    With ``place``, which tells rows apart whenever ``docs`` is read, no copy of ``docs`` is written.
    """
    rows = numbered(docs, "doc_id", place)
    return without(rows, "own_row", row_groups(rows, "own_row", "text").where(~F.col("kept")).select("own_row")).drop("own_row")
