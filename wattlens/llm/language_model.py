"""An interpolated modified Kneser-Ney bigram model of a corpus, and the log-probability of texts.

Spark counts words and pairs of neighbours; each shard of the counts is
written to the shared folder as a sorted array of hashes with its counts.
Workers map these files into memory to score texts, so a model may be larger
than a worker's memory and all workers of a machine share its pages.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.llm.storage import locate, map_batches, new_folder, put_file, slices, stored
from wattlens.llm.words import hashed_words, mixed

START, END, FIRST = 0, 1, 2  # numbers of the marks around a text, and of the first word
HELD = 2_000_000  # counted keys that a task holds before it adds them up


def mapped(address: str, kind: str) -> np.ndarray:
    """A file as an array in mapped memory; one from a store that can't be mapped is first copied to a nameless local file."""
    system, path = locate(address)
    if not system.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    copy = tempfile.TemporaryFile()
    with system.open_input_stream(path) as source:
        while part := source.read(1 << 24):
            copy.write(part)
    return np.memmap(copy, kind, "r")


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their rows of counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first, axis=0, dtype=np.int64)


def dealt(parts: Iterator[tuple[np.ndarray, np.ndarray]], shards: int, shard_of: Callable) -> Iterator[dict]:
    """Add up counted keys and hand them out by shard, in few large rows."""
    held, size = [], 0

    def flush():
        keys, counts = added_up(*(np.concatenate(x) for x in zip(*held)))
        bounds = np.searchsorted(shard_of(keys), np.arange(shards + 1))
        full = np.flatnonzero(np.diff(bounds))
        cut = [slice(bounds[i], bounds[i + 1]) for i in full]
        return {"shard": full, "keys": [keys[c].tobytes() for c in cut], "counts": [counts[c].astype(np.uint32).tobytes() for c in cut]}

    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= HELD:
            yield flush()
            held, size = [], 0
    if size:
        yield flush()


def gathered(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each shard's keys and counts, from rows sorted by shard."""
    last, keys, counts = None, [], []
    for batch in batches:
        for shard, k, c in zip(batch["shard"].to_pylist(), batch["keys"], batch["counts"]):
            if shard != last and keys:
                yield last, *added_up(np.concatenate(keys), np.concatenate(counts))
                keys, counts = [], []
            last = shard
            keys.append(np.frombuffer(k.as_buffer(), np.uint64))
            counts.append(np.frombuffer(c.as_buffer(), np.uint32).reshape(-1, width))
    if keys:
        yield last, *added_up(np.concatenate(keys), np.concatenate(counts))


def discounts(having: list[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, from how many n-grams have the counts 1 to 4."""
    n1, n2, n3, n4 = having
    share = n1 / (n1 + 2 * n2) if n1 else 0.5
    taken = [k - (k + 1) * share * above / n if n else share for k, n, above in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0.0, *(min(max(d, 0.0), k) for k, d in enumerate(taken, 1))])


@dataclass
class BigramModel:
    """Where the counts lie, and the few numbers that hold for all of them."""

    folder: str
    shards: int
    texts: int
    word_ends: list[int]  # how many words the vocabulary's shards hold, added up
    tokens: int
    pairs: int = 0
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_rest: float = 1.0

    @property
    def words(self) -> int:
        """Distinct tokens, with the end of a text."""
        return self.word_ends[-1] + (self.texts > 0)

    def by_hash(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)).astype(np.int64)

    def by_number(self, keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.int64) * self.shards // (self.word_ends[-1] + FIRST)

    def file(self, name: str, shard: int) -> str:
        return f"{self.folder}/{name}-{shard:06}"

    def reader(self) -> Reader:
        return Reader(self)


class Reader:
    """Looks counts up in the mapped files."""

    def __init__(self, model: BigramModel):
        self.model, self.files = model, {}

    def array(self, name: str, shard: int, kind: str) -> np.ndarray:
        if (name, shard) not in self.files:
            self.files[name, shard] = mapped(self.model.file(name, shard), kind)
        return self.files[name, shard]

    def find(self, name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted keys: their places among all keys of that name's shard (-1 where there is none), and their counts."""
        place, count = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        bounds = np.searchsorted(self.model.by_hash(keys), np.arange(self.model.shards + 1))
        for shard in np.flatnonzero(np.diff(bounds)).tolist():
            part = slice(bounds[shard], bounds[shard + 1])
            known = self.array(f"{name}-keys", shard, "<u8")
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[part]), len(known) - 1)
                hit = known[at] == keys[part]
                place[part] = np.where(hit, at, -1)
                count[part] = np.where(hit, self.array(f"{name}-counts", shard, "<u8")[at], 0)
        return place, count

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers (-1: unknown) and counts of words given by hash."""
        order = np.argsort(hashes)
        place, count = self.find("word", hashes[order])
        begin = np.concatenate(([0], self.model.word_ends))[self.model.by_hash(hashes[order])]
        out = np.empty((2, len(hashes)), np.int64)
        out[:, order] = np.where(place >= 0, FIRST + begin + place, -1), count
        return out[0], out[1]

    def neighbours(self, numbers: np.ndarray) -> np.ndarray:
        """For word numbers: followers seen once, twice and more often, and distinct predecessors."""
        out = np.zeros((len(numbers), 4), np.int64)
        shard_of = np.where(numbers >= 0, self.model.by_number(np.maximum(numbers, 0)), -1)
        for shard in np.unique(shard_of[shard_of >= 0]).tolist():
            hit = np.flatnonzero(shard_of == shard)
            known = self.array("near-keys", shard, "<u8")
            if len(known):
                at = np.minimum(np.searchsorted(known, numbers[hit].astype(np.uint64)), len(known) - 1)
                same = known[at] == numbers[hit].astype(np.uint64)
                out[hit[same]] = self.array("near-counts", shard, "<u8").reshape(-1, 4)[at[same]]
        return out


def with_marks(place: np.ndarray, bounds: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of the texts, ends included: the one before it and itself; and each text's first token."""
    tokens = np.insert(place, bounds[1:], end)
    first = bounds[:-1] + np.arange(len(bounds) - 1)
    before = np.concatenate(([start], tokens[:-1]))
    before[first] = start
    return before, tokens, first


def pair_keys(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mixed(before.astype(np.uint64) << np.uint64(32) | token.astype(np.uint64))


def unmixed(keys: np.ndarray) -> np.ndarray:
    """The numbers that ``mixed`` scrambled."""
    x = keys ^ (keys >> np.uint64(29)) ^ (keys >> np.uint64(58))
    x = x * np.uint64(pow(0xD6E8FEB86659FD93, -1, 2**64))
    return x ^ (x >> np.uint64(32))


def train(texts: DataFrame, text: str = "text", shards: int | None = None) -> BigramModel:
    """Count all rows of ``texts``; null texts are empty. ``shards`` follows the number of input partitions.

    Up to 4 billion distinct words are told apart.
    """
    shards = shards or max(8, texts.rdd.getNumPartitions())
    texts = texts.select(F.col(text).alias("text"))
    folder = new_folder(texts.sparkSession, "bigram-model")
    model = BigramModel(folder, shards, 0, [0], 0)
    rows = "shard int, keys binary, counts binary"

    def count_words(batches):
        seen = 0

        def parts():
            nonlocal seen
            for batch in slices(batches):
                hashes, place, _ = hashed_words(batch["text"])
                seen += len(batch)
                yield hashes, np.bincount(place, minlength=len(hashes)).reshape(-1, 1)

        yield from dealt(parts(), shards, model.by_hash)
        yield {"shard": [-1], "keys": [b""], "counts": [np.array([seen], np.uint32).tobytes()]}

    def save(name: str, width: int, more: Callable | None = None):
        """Write each shard's arrays and say how many keys it has, the sum of their counts and how many have the counts 1 to 4."""

        def work(batches):
            for shard, keys, counts in gathered(batches, width):
                if shard < 0:
                    yield {"shard": [-1], "n": [0], "total": [int(counts.sum())], "having": [[0] * 4], "keys": [None], "counts": [None]}
                    continue
                put_file(model.file(f"{name}-keys", shard), keys.astype("<u8").tobytes())
                put_file(model.file(f"{name}-counts", shard), counts.astype("<u8").tobytes())
                having = np.bincount(np.minimum(counts[:, -1], 5), minlength=6)[1:5].tolist()
                yield {"shard": [shard], "n": [len(keys)], "total": [int(counts[:, -1].sum())], "having": [having], "keys": [None], "counts": [None]}
                for out in more(keys, counts) if more else ():
                    many = len(out["shard"])
                    yield out | {"n": [None] * many, "total": [None] * many, "having": [None] * many}

        return work

    def saved(counted: DataFrame, name: str, width: int, more: Callable | None = None) -> tuple[DataFrame, list]:
        placed = counted.repartition("shard").sortWithinPartitions("shard")
        made = stored(map_batches(placed, save(name, width, more), "shard int, n long, total long, having array<long>, keys binary, counts binary"), f"{name}-summary")
        return made, made.where("n is not null").select("shard", "n", "total", "having").collect()  # one short row for each shard

    _, summary = saved(map_batches(texts, count_words, rows), "word", 1)
    sizes = {r.shard: r.n for r in summary}
    model.texts = sum(r.total for r in summary if r.shard < 0)
    model.tokens = sum(r.total for r in summary)
    model.word_ends = np.cumsum([sizes.get(i, 0) for i in range(shards)]).tolist()
    for i in set(range(shards)) - set(sizes):
        put_file(model.file("word-keys", i), b"")
    if model.word_ends[-1] >= 2**32 - FIRST:
        raise ValueError("more than 4 billion distinct words")

    def count_pairs(batches):
        reader = model.reader()

        def parts():
            for batch in slices(batches):
                hashes, place, bounds = hashed_words(batch["text"])
                before, token, _ = with_marks(reader.words(hashes)[0][place], bounds, START, END)
                keys, counts = np.unique(pair_keys(before, token), return_counts=True)
                yield keys, counts.reshape(-1, 1)

        yield from dealt(parts(), shards, model.by_hash)

    def by_word(keys, counts):
        """What each pair says about its two words."""
        pairs = unmixed(keys)
        level = np.minimum(counts[:, 0], 3) - 1
        followers = np.zeros((len(keys), 4), np.int64)
        followers[np.arange(len(keys)), level] = 1
        before = np.zeros((len(keys), 4), np.int64)
        before[:, 3] = 1
        left, right = added_up(pairs >> np.uint64(32), followers), added_up(pairs & np.uint64(2**32 - 1), before)
        yield from dealt(iter([(np.concatenate((left[0], right[0])), np.concatenate((left[1], right[1])))]), shards, model.by_number)

    made, summary = saved(map_batches(texts, count_pairs, rows), "pair", 1, by_word)
    model.pairs = sum(r.n for r in summary)
    model.pair_discounts = discounts(np.sum([r.having for r in summary] or [[0] * 4], axis=0).tolist())
    _, summary = saved(made.where("n is null").select("shard", "keys", "counts"), "near", 4)
    having = np.sum([r.having for r in summary] or [[0] * 4], axis=0).tolist()
    model.word_discounts = discounts(having)
    if model.pairs:
        taken = [having[0], having[1], model.words - having[0] - having[1]]
        model.word_rest = float(model.word_discounts[1:] @ taken) / model.pairs
    for name in ("pair-keys", "near-keys"):
        held = {r.shard for r in summary} if name == "near-keys" else {r.shard for r in made.where("n is not null").select("shard").collect()}
        for i in set(range(shards)) - held:
            put_file(model.file(name, i), b"")
    return model


def score_texts(docs: DataFrame, model: BigramModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``n_tokens``, ``n_known``, ``base_score`` (single words, 0.1 added to each count), ``score`` and ``perplexity``.

    Scores are log10 probabilities of the whole text with its end. Words that
    the model doesn't know share the probability of one word.
    """

    def work(batches):
        reader = model.reader()
        for batch in slices(batches):
            hashes, place, bounds = hashed_words(batch["text"])
            number, count = reader.words(hashes)
            # Places after the distinct words stand for the marks.
            number, count = np.append(number, [START, END if model.texts else -1]), np.append(count, [model.texts] * 2)
            near = reader.neighbours(number)
            before, token, first = with_marks(place, bounds, len(hashes), len(hashes) + 1)
            seen = near[:, 3]
            single = np.where(seen > 0, seen - model.word_discounts[np.minimum(seen, 3)], 0) / max(model.pairs, 1) + model.word_rest / (model.words + 1)
            rest = np.where(count > 0, near[:, :3] @ model.pair_discounts[1:] / np.maximum(count, 1), 1.0)
            known = (number[before] >= 0) & (number[token] >= 0)
            keys, at = np.unique(pair_keys(number[before[known]], number[token[known]]), return_inverse=True)
            pairs = np.zeros(len(token), np.int64)
            pairs[known] = reader.find("pair", keys)[1][at]
            own = np.where(pairs > 0, pairs - model.pair_discounts[np.minimum(pairs, 3)], 0) / np.maximum(count[before], 1)
            score = np.log10(own + rest[before] * single[token])
            base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.words + 1)))[token]
            sizes = np.diff(np.append(first, len(token)))
            total = np.add.reduceat(score, first)
            yield {
                "key": batch["key"],
                "n_tokens": sizes,
                "n_known": np.add.reduceat((count > 0)[token].astype(np.int64), first),
                "base_score": np.add.reduceat(base, first),
                "score": total,
                "perplexity": 10 ** np.minimum(-total / sizes, 300),
            }

    kind = docs.schema[key].dataType.simpleString()
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(named, work, f"key {kind}, n_tokens long, n_known long, base_score double, score double, perplexity double").withColumnRenamed("key", key)


def unseen(key: str, folds: int = 10) -> Column:
    """True for the rows that the model doesn't learn from: one in ``folds``, and those without a key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(True))
