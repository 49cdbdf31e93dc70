"""Words of a batch of texts as 64-bit hashes, the same on every machine."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, each word of the texts as a place among them, and the texts' bounds.

    ASCII letters are lower-cased; words end at ASCII white space; a null text has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = lists.flatten()
    real = pc.not_equal(pc.binary_length(flat), 0)
    words = flat.filter(real).dictionary_encode()
    offsets = lists.offsets.to_numpy()
    upto = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    names = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    return hashes, words.indices.to_numpy(), upto[offsets - offsets[0]]
