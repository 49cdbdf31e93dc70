"""Text quality by compression: a text resembles the examples that help to compress it.

Two dictionaries are filled with good and bad labelled texts. Each block of a
text is compressed with both; the difference of the sizes, as a share of their
sum over the whole text, is turned into a probability by a logistic curve
fitted to labelled texts that are in neither dictionary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.llm.storage import map_batches, slices, stored

BLOCK = 4096  # bytes; short enough that the dictionary still matters at the end of a block


# Letters and digits by kind: what is left of a text is its layout, in any language.
SHAPE = bytes(120 if 97 <= b <= 122 or b >= 128 else 88 if 65 <= b <= 90 else 57 if 48 <= b <= 57 else b for b in range(256))


@dataclass
class CompressionClassifier:
    """Dictionaries for the words and for the layout of texts, each good and bad, and the curve over what they measure."""

    dictionaries: list[tuple[bytes, bytes]]
    weights: list[float]

    def measure(self):
        """A function of a text: for words and for layout, how much better the good dictionary serves it, and the compressed share."""
        import zstandard

        def primed(data):
            return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT))

        pairs = [tuple(map(primed, pair)) for pair in self.dictionaries]

        def measures(text: str | None) -> list[float]:
            out = []
            for data, (good, bad) in zip(views(text), pairs):
                blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
                a, b = sum(len(good.compress(x)) for x in blocks), sum(len(bad.compress(x)) for x in blocks)
                out += [(b - a) / (a + b), math.log((a + b) / 2 / len(data))] if blocks else [0.0, 0.0]
            return out

        return measures

    def probability(self, measures) -> np.ndarray:
        x = np.asarray(measures, float).reshape(-1, len(self.weights) - 1)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def views(text: str | None) -> tuple[bytes, bytes]:
    data = (text or "").encode("utf-8", "replace")
    return data, data.translate(SHAPE)


def fit_curve(measures: list[list[float]], good: list[bool]) -> list[float]:
    """Weights of the logistic curve, the constant last."""
    x, y = np.array(measures), np.array(good, float)
    middle, scale = x.mean(0), np.where(x.std(0) > 0, x.std(0), 1)
    design, weights = np.column_stack([(x - middle) / scale, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):  # Newton's steps; the small penalty keeps perfectly parted classes finite
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + 0.1 * np.eye(len(weights)), design.T @ (y - p) - 0.1 * weights)
        weights += np.clip(step, -2, 2)
    slopes = weights[:-1] / scale
    return [*slopes.tolist(), float(weights[-1] - slopes @ middle)]


def middles(texts: DataFrame, share: dict[str, int]) -> dict[str, bytes]:
    """From the middle of each text whose ``name`` is in ``share`` so many bytes."""

    def work(batches):
        for batch in slices(batches):
            rows = [(n, (t or "").encode("utf-8", "replace")) for n, t in zip(batch["name"].to_pylist(), batch["text"].to_pylist()) if n in share]
            yield {"name": [n for n, _ in rows], "middle": [v[max(0, (len(v) - share[n]) // 2) :][: share[n]] for n, v in rows]}

    return {r["name"]: bytes(r["middle"]) for r in map_batches(texts.select("name", "text"), work, "name string, middle binary").collect()}


def measured(texts: DataFrame, names: set[str], model: CompressionClassifier) -> dict[str, list[float]]:
    """What ``model`` measures on each whole text whose ``name`` is in ``names``."""

    def work(batches):
        measure = model.measure()
        for batch in slices(batches):
            rows = [(n, measure(t)) for n, t in zip(batch["name"].to_pylist(), batch["text"].to_pylist()) if n in names]
            yield {"name": [n for n, _ in rows], "measures": [m for _, m in rows]}

    return {r["name"]: r["measures"] for r in map_batches(texts.select("name", "text"), work, "name string, measures array<double>").collect()}


def held_out(key: str, folds: int = 5) -> Column:
    """True for rows that must not be learnt from; rows without a key are held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = 1500, folds: int = 5, dictionary_bytes: int = 100_000) -> CompressionClassifier:
    """Learn from at most ``most`` labelled texts of each class, chosen by a hash of the key.

    Half of the texts fill the dictionaries with their middles, the other half
    are measured whole and fit the curve. With one class only, the scores are
    its share. Null labels, rows held out and labels without a document are
    left aside.
    """
    known = labels.where(~held_out(key, folds) & F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key")).agg(F.max(label).alias("_good"))
    order = F.xxhash64("_key")
    picked = [known.where(F.col("_good") == k).orderBy(order, "_key").limit(most) for k in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # at most twice ``most`` rows
    rows = docs.join(chosen, docs[key] == chosen["_key"]).groupBy("_key", "_good").agg(F.min(text).alias("text"))
    texts = stored(rows.select(F.col("_key").cast("string").alias("name"), (F.col("_good") == 1).alias("good"), "text"), "labelled-texts")
    sample = sorted(texts.select("name", "good").collect(), key=lambda r: r["name"][::-1])  # classes, sources and ages mixed, the same in every run
    filling, fitting = sample[::2], sample[1::2]
    count = {k: sum(r["good"] == k for r in filling) for k in (True, False)}
    middle = middles(texts, {r["name"]: max(200, dictionary_bytes // count[r["good"]]) for r in filling})
    words = [b"\n".join(middle[r["name"]] for r in filling if r["good"] == k)[:dictionary_bytes].ljust(8) for k in (True, False)]
    model = CompressionClassifier([tuple(words), tuple(w.translate(SHAPE) for w in words)], [0.0] * 5)
    if len({r["good"] for r in fitting}) < 2:
        even = (sum(r["good"] for r in sample) + 1) / (len(sample) + 2)
        model.weights[-1] = math.log(even / (1 - even))
        return model
    measures = measured(texts, {r["name"] for r in fitting}, model)
    model.weights = fit_curve([measures[r["name"]] for r in fitting], [r["good"] for r in fitting])
    return model


def score_quality(docs: DataFrame, model: CompressionClassifier, accept: float = 0.3, folds: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``accept`` on).

    Whole texts are scored. Null and empty texts get the curve's value for no difference.
    """

    def work(batches):
        measure = model.measure()
        for batch in slices(batches):
            yield {"key": batch["key"], "score": model.probability([measure(t) for t in batch["text"].to_pylist()])}

    kind = docs.schema[key].dataType.simpleString()
    scored = map_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), work, f"key {kind}, score double").withColumnRenamed("key", key)
    return scored.select(key, held_out(key, folds).alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))


def accepted(docs: DataFrame, model: CompressionClassifier, accept: float = 0.3, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is at least ``accept``; columns as they were."""

    def work(batches):
        measure = model.measure()
        for batch in slices(batches, text):
            keep = model.probability([measure(t) for t in batch[text].to_pylist()]) >= accept
            kept = batch.filter(keep)
            yield {name: kept[name] for name in kept.schema.names}

    return map_batches(docs, work, docs.schema)
