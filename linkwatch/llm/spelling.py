"""Probability of a word's spelling by logistic mixing of hashed-context bit predictors.

A word is read as bytes and one end mark, each as eight bits. For every bit some
hashed contexts, from the last byte to the whole word so far, tell how often it
was 1 among the training words. The predictions are combined in the logistic
domain with weights that a gate picks by how well the longest context is known;
a last table then refines the result by how such predictions turned out.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

#: Contexts: this many bytes before the current one; -1 the whole word so far.
ORDERS = (1, 2, 3, 4, 6, -1)
#: Bytes of the word so far that its context covers at most.
WHOLE = 24
SLOTS = 1 << 18
GATES, LEVELS = 5, 24
END = b"\x00"


def bits_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every bit of every word: the number of its word, its value and its slot in each context's table."""
    data = np.frombuffer(END.join(words) + END, np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    owner = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # One walk back from every byte, which ends at the start of its word: each context is the hash after that many steps.
    value, found = np.ones(len(data), np.uint64), {}
    going = np.arange(len(data))
    for back in range(1, WHOLE + 1):
        value[going] *= np.uint64(0x100000001B3)
        going = going[place[going] >= back]
        value[going] += data[going - back] + np.uint64(1)
        if back in ORDERS:
            found[back] = value.copy()
    contexts = [found.get(order, value) * np.uint64(2 * order + 9) for order in ORDERS]
    shifts = np.arange(7, -1, -1, dtype=np.uint64)
    bit = ((data[:, None] >> shifts) & np.uint64(1)).astype(np.int64)
    node = (np.uint64(256) | data)[:, None] >> (shifts + np.uint64(1))
    slots = np.stack([((c[:, None] * np.uint64(0x9E3779B97F4A7C15) + node) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(46) for c in contexts])
    return np.repeat(owner, 8), bit.ravel(), slots.reshape(len(ORDERS), -1).astype(np.int64)


def tally(words: list[bytes]) -> np.ndarray:
    """How often each slot of each context saw a 0 and a 1: shape (contexts, 2, SLOTS)."""
    _, bit, slots = bits_of(words)
    return np.stack([np.bincount(s + SLOTS * bit, minlength=2 * SLOTS).reshape(2, SLOTS) for s in slots]).astype(np.float32)


@dataclass
class SpellingModel:
    counts: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.full((GATES, len(ORDERS)), 0.3))
    refined: np.ndarray = field(default_factory=lambda: np.stack([np.zeros((GATES, LEVELS)), np.zeros((GATES, LEVELS))]))

    @cached_property
    def evidence(self) -> tuple[np.ndarray, np.ndarray]:
        """What each slot of each context says, as log-odds of a 1, and how often it was seen."""
        return self.weigh(self.counts[:, 0], self.counts[:, 1])

    @staticmethod
    def weigh(no: np.ndarray, yes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total = no + yes
        return np.log((yes + np.float32(0.02)) / (no + np.float32(0.02))) * (total > 0), total

    def predict(self, inputs: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gate, mixed log-odds and refined probability of a 1 for each bit, from its contexts' evidence."""
        known = (total[3:] > 2).sum(axis=0)
        gate = np.minimum(known + (total[-1] > 30), GATES - 1)
        mixed = np.clip(np.einsum("kb,kb->b", self.weights.T.astype(np.float32)[:, gate], inputs), -12, 12)
        level = ((mixed + 12) * (LEVELS - 1) / 24).astype(np.int64)
        no, yes = self.refined[0][gate, level], self.refined[1][gate, level]
        return gate, mixed, (30 / (1 + np.exp(-mixed)) + yes) / (30 + no + yes)

    def learn(self, words: list[bytes], rate: float = 0.01) -> None:
        """Online pass over words that are part of the counts: weights first, then the refining table, batch after batch."""
        for at in range(0, len(words), 50):
            _, bit, slots = bits_of(words[at : at + 50])
            # The words are part of the counts: their own occurrence is taken out.
            seen = np.stack([c[:, s] for c, s in zip(self.counts, slots)], axis=1)
            inputs, total = self.weigh(np.maximum(seen[0] - (bit == 0), 0), np.maximum(seen[1] - (bit == 1), 0))
            gate, mixed, _ = self.predict(inputs, total)
            error = (bit - 1 / (1 + np.exp(-mixed))) * inputs
            for k in range(len(ORDERS)):
                self.weights[:, k] += rate * np.bincount(gate, error[k], GATES) / np.maximum(1, np.bincount(gate, minlength=GATES)) ** 0.5
            level = ((mixed + 12) * (LEVELS - 1) / 24).astype(np.int64)
            np.add.at(self.refined, (bit, gate, level), 1)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of each word's spelling, end mark included."""
        owner, bit, slots = bits_of(words)
        inputs, total = (np.stack([table[s] for table, s in zip(tables, slots)]) for tables in self.evidence)
        chance = np.clip(self.predict(inputs, total)[2], 1e-6, 1 - 1e-6)
        return np.bincount(owner, np.log10(np.where(bit == 1, chance, 1 - chance)), len(words))
