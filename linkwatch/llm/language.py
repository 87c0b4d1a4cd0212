"""Language identification with bit-sliced filters of letter n-grams.

One table per n-gram length and hash function holds, in each slot, a bitmask of
languages. The bitwise AND of an n-gram's slots names all languages that contain
it, with some false positives. A text's count for each language, corrected for
the share that chance would give, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwatch.llm.words import byte_table

#: Bytes per n-gram.
LENGTHS = (3, 4, 5)
#: Slots of each filter table and hash functions; all tables together take SLOTS * HASHES * 8 bytes for every 64 languages.
SLOTS, HASHES = 1 << 20, 2
#: Languages whose n-grams a task counts at once, at 16 MB each, before it hands them on.
COUNTED = 8
#: An n-gram belongs to the languages in which it is at least this share as frequent as in the language that uses it most.
TYPICAL = 0.2
LETTERS = byte_table({b for b in range(0x80) if not chr(b).isalpha()})
PIECE = 1 << 18


def grams(texts: list[bytes]) -> np.ndarray:
    """Hashes of all n-grams of the texts' letters; a run of other characters counts as one space."""
    data = np.frombuffer(b" " + b" ".join(texts).translate(LETTERS) + b" ", np.uint8)
    data = data[(data != 32) | (np.append(32, data[:-1]) != 32) | (np.arange(len(data)) == 0)]
    found, value = [], np.zeros(len(data), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        value = value[: len(data) - n + 1] * np.uint64(0x100000001B3) + data[n - 1 :] + np.uint64(1)
        if n in LENGTHS:
            mixed = value * np.uint64(0x9E3779B97F4A7C15 + 2 * n)
            found.append(mixed ^ (mixed >> np.uint64(29)))
    return np.concatenate(found)


def slot(found: np.ndarray, k: int) -> np.ndarray:
    """Slot of each n-gram under hash function ``k``."""
    return ((found * np.uint64(0xD6E8FEB86659FD93 + 2 * k)) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    names: list[str]
    #: Per hash function, one row of bitmasks for every 64 languages.
    masks: list[np.ndarray]
    #: For each language, the share of arbitrary n-grams that its filters contain wrongly.
    chance: np.ndarray

    def shares(self, text: bytes) -> np.ndarray:
        """For each language, the share of the text's n-grams that it contains, corrected for chance."""
        counts, total = np.zeros(len(self.names)), 0
        for at in range(0, max(1, len(text)), PIECE):
            found = grams([text[at : at + PIECE]])
            slots = [slot(found, k) for k in range(HASHES)]
            for row in range(0, len(self.names), 64):
                mask = np.bitwise_and.reduce([m[row // 64][at] for m, at in zip(self.masks, slots)])
                counts[row : row + 64] += [np.count_nonzero(mask & np.uint64(1 << i)) for i in range(len(self.names[row : row + 64]))]
            total += len(found)
        return np.clip((counts / max(1, total) - self.chance) / (1 - self.chance), 0, 1)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Build the filters from all rows of ``docs`` with a text and a language.

    Each task adds up its own n-grams in arrays of fixed size, one per language
    and hash function, for a few languages at a time; Spark sums these slot by slot.
    Any number of languages will do.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def packed(sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for name, own in sums.items():
            for k in range(HASHES):
                used = np.flatnonzero(own[k])
                for part in np.array_split(used, max(1, len(used) // 50_000)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(part)), pa.array(np.full(len(part), k), pa.int32()), pa.array(part, pa.int32()), pa.array(own[k][part])],
                        names=["lang", "k", "slot", "n"],
                    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            by_language: dict[str, list[bytes]] = {}
            for name, value in zip(*(c.to_pylist() for c in batch.columns)):
                by_language.setdefault(name, []).append(value.encode("utf-8", "surrogatepass"))
            for name, texts in by_language.items():
                if name not in sums and len(sums) == COUNTED:
                    yield from packed(sums)
                    sums = {}
                own = sums.setdefault(name, np.zeros((HASHES, SLOTS), np.int64))
                joined = b" ".join(texts)
                for at in range(0, len(joined), PIECE):
                    found = grams([joined[at : at + PIECE]])
                    for k in range(HASHES):
                        own[k] += np.bincount(slot(found, k), minlength=SLOTS)
        yield from packed(sums)

    counted = rows.mapInArrow(count, "lang string, k int, slot int, n long").groupBy("lang", "k", "slot").agg(F.sum("n").alias("n"))
    totals = {r["lang"]: r["n"] for r in counted.where("k = 0").groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    names = sorted(totals)
    rows_of_masks = range((len(names) + 63) // 64)
    masks = [np.zeros((len(rows_of_masks), SLOTS), np.uint64) for _ in range(HASHES)]
    if names:
        share = F.col("n") / F.element_at(F.create_map(*(F.lit(x) for name in names for x in (name, float(totals[name])))), F.col("lang"))
        bit = F.element_at(F.create_map(*(F.lit(x) for i, name in enumerate(names) for x in (name, i))), F.col("lang"))
        rated = counted.select("k", "slot", share.alias("share"), bit.alias("bit"))
        pairs = rated.groupBy("k", "slot").agg(F.max("share").alias("most"), F.collect_list(F.struct("share", "bit")).alias("each"))
        kept = [F.expr(f"aggregate(each, 0L, (m, e) -> m | if(e.share >= {TYPICAL} * most and e.bit div 64 = {row}, shiftleft(1L, e.bit % 64), 0L))")
                for row in rows_of_masks]
        table = pairs.select("k", "slot", *(mask.alias(f"mask{row}") for row, mask in enumerate(kept))).toArrow()
        k, at = (table[c].to_numpy() for c in ("k", "slot"))
        for row in rows_of_masks:
            mask = table[f"mask{row}"].to_numpy().view(np.uint64)
            for i in range(HASHES):
                masks[i][row, at[k == i]] = mask[k == i]
    filled = [[np.count_nonzero(m[i // 64] & np.uint64(1 << i % 64)) / SLOTS for m in masks] for i in range(len(names))]
    return LanguageFilters(names, masks, np.prod(np.array(filled).reshape(len(names), HASHES), axis=1))


def predict(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the winner's part of all languages' shares, for each whole text.

    A null text, one without letters, and every text when nothing was learned, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    kept = [f for f in docs.schema if f.name not in ("lang_pred", "score")]

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for value in batch.column(batch.schema.get_field_index(text)).to_pylist():
                if not model.names or not value or not any(map(str.isalpha, value)):
                    names.append("und")
                    scores.append(0.0)
                    continue
                shares = model.shares(value.encode("utf-8", "surrogatepass"))
                best = int(shares.argmax())
                names.append(model.names[best])
                scores.append(float(shares[best] / shares.sum()) if shares.sum() else 0.0)
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*(f.name for f in kept), "lang_pred", "score"])

    return docs.mapInArrow(decide, T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
