"""Token ids of whole texts by a public vocabulary that drops white space.

Such a tokenizer treats each word (a run without white space) on its own, so
a batch is cut into words, each distinct word is encoded once, and the texts'
ids are gathered from the table of words.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Letters that have one lower-case form of the same length, and marks that split off them in one piece.
CASED = "".join(chr(c) for c in [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)] if chr(c) not in "×÷")
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")
PROBES = ["Ab", "Été,", "ñ!!", "word...", "###", "x%%%", "ÿØ"]


def byte_letters() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


def gather(table: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches of ``table`` that begin at ``start`` and are ``size`` long, one after another."""
    total = int(size.sum())
    kind = np.int32 if max(total, len(table)) < 2**31 else np.int64
    place = np.repeat((start - (np.cumsum(size) - size)).astype(kind), size)
    place += np.arange(total, dtype=kind)
    return table[place]


class Subwords:
    """Encodes batches of texts by the vocabulary stored at ``path``.

    ``merge`` turns distinct pieces of words into ids: the tokenizers library,
    unless another function is given. Words with other characters than Latin
    letters and marks always go through the library as a whole.
    """

    def __init__(self, path: str, merge: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]] | None = None):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = merge or self.by_library
        with open(path, encoding="utf-8") as file:
            self.special = [t["content"] for t in json.load(file).get("added_tokens") or []]
        self.letters = byte_letters()
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != [i for w in "ab" for i in self.tokenizer.encode(w, add_special_tokens=False).ids]:
            raise ValueError(f"{path}: this vocabulary keeps white space, so words can't be encoded on their own")
        self.pieces_hold = True
        self.pieces_hold = self.words(pa.array(PROBES))[0].tolist() == self.whole(PROBES)[0].tolist()

    def whole(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def by_library(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        model, letters = self.tokenizer.model, self.letters
        found = [[t.id for t in model.tokenize(p if p.isascii() else p.encode().decode("latin-1").translate(letters))] for p in pieces.to_pylist()]
        return np.array([i for ids in found for i in ids], np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A table of ids, and for each word where its ids begin there and how many they are."""
        stem = pc.utf8_rtrim(words, characters=MARKS)
        odd = pc.not_equal(pc.binary_length(pc.utf8_ltrim(stem, characters=CASED)), 0)
        for text in self.special:
            odd = pc.or_(odd, pc.match_substring(words, text))
        odd = odd.to_numpy(zero_copy_only=False) | (not self.pieces_hold)
        stem = pc.if_else(pa.array(odd), "", stem)
        marks = pc.if_else(pa.array(odd), "", pc.utf8_ltrim(words, characters=CASED))
        pieces = pa.concat_arrays([pc.utf8_lower(stem), marks, pa.array([""])]).dictionary_encode()
        part = pieces.indices.to_numpy(zero_copy_only=False)
        blank = part[-1]
        ids, size = self.merge(pieces.dictionary.filter(pc.not_equal(pieces.dictionary, "")))
        size = np.insert(size, blank, 0)
        begin = np.cumsum(size) - size
        both = part[:-1].reshape(2, -1).T.ravel()
        table, size = gather(ids, begin[both], size[both]), size[both].reshape(-1, 2).sum(1)
        begin = np.cumsum(size) - size
        if odd.any():
            ids, size[odd] = self.whole(words.filter(pa.array(odd)).to_pylist())
            begin[odd] = len(table) + np.cumsum(size[odd]) - size[odd]
            table = np.concatenate((table, ids))
        return table, begin, size

    def batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has. A null text has none."""
        at, bounds, (table, begin, size) = self.split(texts)
        return gather(table, begin[at], size[at]), self.per_text(size[at], bounds)

    def counts(self, texts: pa.Array) -> np.ndarray:
        at, bounds, (_, _, size) = self.split(texts)
        return self.per_text(size[at], bounds)

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = lists.flatten().dictionary_encode()
        bounds = lists.offsets.to_numpy()
        return words.indices.to_numpy(zero_copy_only=False), bounds - bounds[0], self.words(words.dictionary)

    @staticmethod
    def per_text(size: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(size)))[bounds])
