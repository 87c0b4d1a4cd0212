"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's distinct words and their first letters, as 64-bit hashes. Each
term has a weight and a short vector; the products of the vectors of any two terms
of a text add what the pair means together, such as an insult next to the mention
of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwatch.llm.words import BY_PUNCTUATION, blocks, shingles, word_hashes

#: Labelled rows that the model is fitted on, at most.
TRAINING_ROWS = 20_000
#: Rows that are scored together.
ROWS = 500
#: First bytes of a word that make its second term.
STEM = 5
FACTORS = 4
EPOCHS = 6
PRIOR, START, MARGIN = 20, 1.5, 1.0


def terms(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct term hashes of each text; null and empty texts have none."""
    found = []
    for part in blocks(texts):
        whole = shingles(*word_hashes(texts[part], BY_PUNCTUATION), 1)
        stems = shingles(*word_hashes(texts[part], BY_PUNCTUATION, STEM), 1)
        found += [np.concatenate([w, s[~np.isin(s, w)] ^ np.uint64(1)]) for w, s in zip(whole, stems)]
    return found


@dataclass
class FactorizationMachine:
    """Weights of the known terms (sorted hashes); terms never seen in training add nothing."""

    known: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, at: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of the texts whose term numbers are ``at[starts[i]:starts[i + 1]]``, their vector sums and sizes."""
        sums = np.add.reduceat(np.vstack([self.vectors[at], np.zeros((1, FACTORS))]), starts[:-1])
        squares = np.add.reduceat(np.append((self.vectors[at] ** 2).sum(axis=1), 0), starts[:-1])
        linear = np.add.reduceat(np.append(self.weights[at], 0), starts[:-1])
        size = np.diff(starts)
        empty = size == 0
        sums[empty], squares[empty], linear[empty] = 0, 0, 0
        size = np.maximum(size, 1)
        return self.bias + linear + ((sums**2).sum(axis=1) - squares) / (2 * size), sums, size

    def score(self, found: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each text's terms."""
        kept = []
        for one in found:
            at = np.minimum(np.searchsorted(self.known, one), max(0, len(self.known) - 1))
            kept.append(at[self.known[at] == one] if len(self.known) else at[:0])
        starts = np.cumsum([0, *map(len, kept)])
        return 1 / (1 + np.exp(-np.clip(self.logits(np.concatenate(kept), starts)[0], -30, 30)))


def fit(values: np.ndarray, sizes: np.ndarray, labels: np.ndarray, rate: float = 0.05, decay: float = 1e-4) -> FactorizationMachine:
    """Fit by AdaGrad in small batches on the terms of all texts, one after another, how many each has, and 0/1 labels.

    Terms of a single text are left out.

    Without rows of both labels the score is the smoothed share of label 1 everywhere.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    known, counts = np.unique(values, return_counts=True)
    known, counts = known[counts > 1], counts[counts > 1]
    rng = np.random.default_rng(11)
    model = FactorizationMachine(known, float(np.log(share / (1 - share))), np.zeros(len(known)), rng.normal(0, 0.01, (len(known), FACTORS)))
    if not 0 < labels.sum() < len(labels):
        model.vectors[:] = 0
        return model
    numbers = []
    for one in np.split(values, np.cumsum(sizes)[:-1]):
        at = np.minimum(np.searchsorted(known, one), max(0, len(known) - 1))
        numbers.append((at[known[at] == one] if len(known) else at[:0]).astype(np.int32))
    # Start from each term's own log-odds, held back by PRIOR texts of the usual mixture and less a MARGIN of chance.
    of_label = np.bincount(np.concatenate(numbers), np.repeat(labels, list(map(len, numbers))), len(known))
    of_others = counts - of_label
    odds = np.log((of_label + PRIOR * share) / (of_others + PRIOR * (1 - share)) * (1 - share) / share)
    model.weights = START * np.sign(odds) * np.maximum(0, np.abs(odds) - MARGIN)
    seen, seen_vectors, seen_bias = np.full(len(known), 1e-3), np.full((len(known), FACTORS), 1e-3), 1e-3
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            own = [numbers[i] for i in batch.tolist()]
            starts, at = np.cumsum([0, *map(len, own)]), np.concatenate(own)
            logits, sums, size = model.logits(at, starts)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[batch]) / len(batch)
            row = np.repeat(np.arange(len(batch)), np.diff(starts))
            used, back = np.unique(at, return_inverse=True)
            slope = np.bincount(back, error[row], len(used)) + decay * model.weights[used]
            pull = (error / size)[row][:, None] * (sums[row] - model.vectors[at])
            slopes = np.stack([np.bincount(back, pull[:, k], len(used)) for k in range(FACTORS)], axis=1) + decay * model.vectors[used]
            seen[used] += slope**2
            seen_vectors[used] += slopes**2
            seen_bias += error.sum() ** 2
            model.weights[used] -= rate * slope / np.sqrt(seen[used])
            model.vectors[used] -= rate * slopes / np.sqrt(seen_vectors[used])
            model.bias -= rate * error.sum() / np.sqrt(seen_bias)
    return model


def train(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", key: str = "doc_id", text: str = "text") -> FactorizationMachine:
    """Fit on at most TRAINING_ROWS rows of ``labels`` that are ``usable`` and have a label, taken in the order of a hash of their key."""
    chosen = labels.where(usable & F.col(label).isNotNull()).select(F.col(key).alias("chosen_id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("chosen_id"), "label").limit(TRAINING_ROWS)
    rows = docs.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("chosen_id"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = terms(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f.tobytes() for f in found], pa.binary())], names=["label", "terms"])

    sample = rows.select("label", text).mapInArrow(describe, "label int, terms binary").toArrow()
    # The column's own memory serves as one long array: no copy per text.
    lists = sample["terms"].combine_chunks().cast(pa.large_binary())
    ends = np.frombuffer(lists.buffers()[1], np.int64)[lists.offset : lists.offset + len(lists) + 1] // 8 if len(lists) else np.zeros(1, np.int64)
    values = np.frombuffer(lists.buffers()[2] or b"", np.uint64)[ends[0] : ends[-1]] if len(lists) else np.zeros(0, np.uint64)
    labels = sample["label"].to_numpy().astype(float)
    del sample
    return fit(values, np.diff(ends), labels)


def score(docs: DataFrame, model: FactorizationMachine, text: str = "text", to: str = "score") -> DataFrame:
    """Add the toxicity ``score`` (0 to 1) of each whole text; null and empty texts get the model's bias."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema if f.name != to]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS)):
            scores = shared.value.score(terms(rows.column(rows.schema.get_field_index(text)).to_pylist()))
            columns = [rows.column(rows.schema.get_field_index(f.name)) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.float64())], names=[*(f.name for f in kept), to])

    return docs.mapInArrow(rate, T.StructType([*kept, T.StructField(to, T.DoubleType())]))


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether the crc32 of ``key`` as text leaves ``fold`` modulo ``folds``; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds == fold


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` scored below ``threshold``; columns stay as they are, whatever their names.

    Null and empty texts get the model's bias, which rejects them only where most labelled texts are toxic.
    """
    model = train(docs, labels, ~held_out("doc_id", 5, 0))
    own = max(docs.columns, key=len) + "_toxicity"
    return score(docs, model, to=own).where(F.col(own) < threshold).select(docs.columns)
