"""Byte-pair merges of many words at once, on ragged arrays.

The symbols of all words lie in one array. In each step every word finds its
pair of lowest rank and merges all places where that pair stands, so the
number of steps is that of the word with the most merges, not of all words.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa

from wattlens.llm.subwords import byte_letters

NONE = np.iinfo(np.int32).max
AT_ONCE = 32_000  # words, so that the arrays stay in the processor's cache


class PairMerges:
    """The merge rules of a byte-pair vocabulary stored as JSON."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        inner = len(model.get("continuing_subword_prefix") or "")
        left, right = (np.array([vocab[p[i]] for p in pairs], np.uint64) for i in (0, 1))
        made = np.array([vocab[a + b[inner:]] for a, b in pairs], np.int32)
        self.bits = int(max(vocab.values())).bit_length()
        key = left << np.uint64(self.bits) | right
        self.slots = int(len(pairs) * 8).bit_length()
        self.home, self.keys, self.ranks, self.made = self.hashed(key, np.arange(len(pairs), dtype=np.int32), made)
        letters = [chr(c) for _, c in sorted(byte_letters().items())]
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int32)

    def slot(self, key: np.ndarray) -> np.ndarray:
        return (key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.slots)

    def hashed(self, key: np.ndarray, rank: np.ndarray, made: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pairs ordered by slot, and for each slot the place of its first pair."""
        order = np.argsort(self.slot(key), kind="stable")
        home = np.searchsorted(self.slot(key)[order], np.arange((1 << self.slots) + 1, dtype=np.uint64)).astype(np.int32)
        self.deepest = int(np.diff(home).max())
        end = np.zeros(self.deepest, np.int32)
        return home, np.concatenate((key[order], np.full(self.deepest, 2**64 - 1, np.uint64))), np.concatenate((rank[order], end)), np.concatenate((made[order], end))

    def find(self, key: np.ndarray) -> np.ndarray:
        """The place of each pair among the rules, -1 where there is none."""
        slot = self.slot(key)
        at = self.home[slot]
        out = np.where(self.keys[at] == key, at, np.int32(-1))
        rest = np.flatnonzero((out < 0) & (self.home[slot + np.uint64(1)] - at > 1))
        for step in range(1, self.deepest):
            hit = self.keys[at[rest] + step] == key[rest]
            out[rest[hit]] = at[rest[hit]] + step
        return out

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has. No word is empty."""
        made = [self.merge(words[i : i + AT_ONCE]) for i in range(0, len(words), AT_ONCE)] or [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
        return np.concatenate([m[0] for m in made]), np.concatenate([m[1] for m in made])

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        letters = np.frombuffer(words.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        size = np.diff(bounds)
        symbol = self.inner[letters]
        ends = np.cumsum(size) - 1
        symbol[ends] = self.last[letters[ends]]
        follows = np.ones(len(symbol), bool)  # whether the next symbol is of the same word
        follows[ends] = False
        place = np.arange(len(symbol))  # of the symbols that are still in words with merges to do
        alive = np.ones(len(symbol), bool)
        now, more, word = symbol.copy(), follows, np.repeat(np.arange(len(words)), size)
        while len(now) > 1:
            key = now.astype(np.uint64) << np.uint64(self.bits)
            key[:-1] |= now[1:].astype(np.uint64)
            rule = np.full(len(now), -1, np.int32)
            pair = np.flatnonzero(more)
            rule[pair] = self.find(key[pair])
            rank = np.where(rule >= 0, self.ranks[rule], NONE)
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat(rank, first)
            length = np.diff(np.append(first, len(now)))
            hit = (rank == np.repeat(best, length)) & (rank != NONE)
            run = hit[1:] & hit[:-1]
            if run.any():  # a pair of equal symbols that overlaps itself: every other place of a run counts
                spot = np.arange(len(hit))
                began = np.maximum.accumulate(np.where(hit & ~np.concatenate(([False], hit[:-1])), spot, 0))
                hit &= (spot - began) % 2 == 0
            at = np.flatnonzero(hit)
            now[at] = self.made[rule[at]]
            more[at] = more[at + 1]
            symbol[place[at]] = now[at]
            alive[place[at + 1]] = False
            keep = np.repeat(best != NONE, length)
            keep[at + 1] = False
            now, more, word, place = now[keep], more[keep], word[keep], place[keep]
        return symbol[alive], np.add.reduceat(alive, ends - size + 1, dtype=np.int64)
