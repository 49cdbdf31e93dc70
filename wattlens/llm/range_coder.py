"""Static asymmetric numeral systems over token ids, many lanes at a time.

All ids of a file share one table of frequencies. A block deals its ids to
lanes in turn, each with a 64-bit state of its own, so that every step codes
one id in each lane by array operations. Blocks don't depend on each other.
"""

from __future__ import annotations

import zlib

import numpy as np

LOW = 1 << 31  # a state that falls below takes in 32 bits when decoding
MOST_LANES = 2048


class Frequencies:
    """Shares of 2**bits for each id that occurs."""

    def __init__(self, ids: np.ndarray, share: np.ndarray, bits: int):
        self.ids, self.share, self.bits = ids.astype(np.uint32), share.astype(np.uint32), bits
        self.begin = (np.cumsum(share) - share).astype(np.uint32)

    @classmethod
    def of(cls, ids: np.ndarray) -> Frequencies:
        counts = np.bincount(ids)
        present = np.flatnonzero(counts)
        bits = min(max(16, int(len(present)).bit_length() + 4), 28)
        share = 1 + (counts[present] * (((1 << bits) - len(present)) / max(len(ids), 1))).astype(np.int64)
        share[share.argmax()] += (1 << bits) - share.sum()
        return cls(present, share, bits)

    def encode(self, ids: np.ndarray) -> bytes:
        """One block: lanes, words, checksum, the last states and the words, for at least one id."""
        lanes = max(1, min(MOST_LANES, len(ids) // 256))
        place = np.zeros(int(self.ids[-1]) + 1, np.uint32)
        place[self.ids] = np.arange(len(self.ids), dtype=np.uint32)
        rows = np.full(-(-len(ids) // lanes) * lanes, place[ids[0]], np.uint32)
        rows[: len(ids)] = place[ids]
        share, begin = self.share.astype(np.uint64), self.begin.astype(np.uint64)
        bits, state, words = np.uint64(self.bits), np.full(lanes, LOW, np.uint64), []
        for row in rows.reshape(-1, lanes)[::-1]:
            f = share[row]
            full = state >= f << np.uint64(63 - self.bits)
            words.append(state[full].astype(np.uint32))
            state = np.where(full, state >> np.uint64(32), state)
            whole = state // f
            state = (whole << bits) + (state - whole * f) + begin[row]
        out = np.concatenate(words[::-1])
        head = np.array([lanes, len(out), zlib.crc32(ids.astype("<u4").tobytes())], "<u8")
        return head.tobytes() + state.astype("<u8").tobytes() + out.astype("<u4").tobytes()

    def decode(self, block: bytes, count: int) -> np.ndarray:
        """The ``count`` ids of a block; an error if they don't have the checksum it carries."""
        lanes, size, check = (int(x) for x in np.frombuffer(block, "<u8", 3))
        state = np.frombuffer(block, "<u8", lanes, 24).astype(np.uint64)
        words = np.frombuffer(block, "<u4", size, 24 + 8 * lanes).astype(np.uint64)
        which = np.repeat(np.arange(len(self.ids), dtype=np.uint32), self.share)
        share, begin = self.share.astype(np.uint64), self.begin.astype(np.uint64)
        bits, mask, at = np.uint64(self.bits), np.uint64((1 << self.bits) - 1), 0
        rows = np.empty((-(-count // lanes), lanes), np.uint32)
        for i in range(len(rows)):
            slot = state & mask
            row = rows[i] = which[slot]
            state = share[row] * (state >> bits) + slot - begin[row]
            low = np.flatnonzero(state < LOW)
            if at + len(low) > size:
                raise ValueError("a block of token ids is damaged: it ends too soon")
            state[low] = state[low] << np.uint64(32) | words[at : at + len(low)]
            at += len(low)
        ids = self.ids[rows.ravel()[:count]]
        if zlib.crc32(ids.astype("<u4").tobytes()) != check:
            raise ValueError("a block of token ids is damaged: its checksum differs")
        return ids
