"""Exact Jaccard join of documents on their word shingles.

The universe of shingle hashes is cut into segments, more of them for larger
sets. Two similar sets differ in few shingles, so with more segments than
differences some segment holds the same shingles in both: documents are
looked up by (segment, its shingles). Sets fall into size bands, each with the
layout that costs least: plain segments, or half as many larger ones that also
match when one shingle is missing (one-deletion neighbourhoods). A few spare
segments let every set leave out its smallest ones, which common passages would
make crowded. No similar pair can be missed.

Sets that meet in a segment are first held against each other by the parities
of their shingles in 2048 cells: two sets differ in at least as many shingles
as in cells. What may be similar is verified on the whole sets, first each set
with its nearest, then all pairs that still lie in different groups.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.links import components, in_blocks, sorted_groups
from wattlens.llm.storage import map_batches, slices, small, stored
from wattlens.llm.words import hashed_words, mixed

def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's runs of ``width`` words; a shorter text is one run."""
    distinct, word, bounds = hashed_words(texts)
    if not len(word):
        return [np.zeros(0, np.uint64)] * len(texts)
    word = distinct[word]
    run = mixed(word)
    for i in range(1, width):
        run[:-i or None] = mixed(run[:-i or None] + word[i:])
    out = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(run[a : b - width + 1]))
        else:
            part = np.uint64(b - a)
            for w in word[a:b]:
                part = mixed(np.array([part]) + w)[0]
            out.append(np.array([part] if b > a else [], np.uint64))
    return out


def differences(size: int, percent: int) -> int:
    """How many shingles two similar sets may have that are in one only, if the smaller has ``size``."""
    return (100 - percent) * (size + 100 * size // percent) // (100 + percent)


def band_of(size: int, percent: int) -> tuple[int, int]:
    """First size and end of the band that holds ``size``. Similar sets are in one band or in neighbouring ones."""
    begin, end = 1, 2
    while size >= end:
        begin, end = end, max(end + 1, 100 * (end - 1) // percent + 1)
    return begin, end


def layout(begin: int, end: int, percent: int) -> tuple[int, int, int]:
    """Segments, what each counts (2: with neighbourhoods) and how much a set may leave out, for pairs whose smaller set is in the band."""
    needed = differences(end - 1, percent) + 1
    if needed == 1:
        return 0, 1, 0  # only equal sets are similar
    spare = needed // 20
    total, mean = needed + 2 * spare, begin / (needed + 2 * spare)
    crowded = 50.0  # what a segment costs that holds too little to tell sets apart, against one key
    plain = total * (1 + crowded * np.exp(-mean) * (1 + mean))
    wide = -(-total // 2) * (2 + 2 * mean + crowded * np.exp(-2 * mean) * (1 + 2 * mean + 2 * mean**2))
    return (total, 1, spare) if plain <= wide else (-(-total // 2), 2, spare)


def segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """All keys under which a set is looked up: those of its own band and, as the larger set, of the band below."""
    begin, end = band_of(len(shingles), percent)
    bands = [(begin, end)]
    if begin > 1 and len(shingles) <= 100 * (begin - 1) // percent:
        bands.append(band_of(begin - 1, percent))
    keys = []
    for first, last in bands:
        many, counts, spare = layout(first, last, percent)
        if not many:
            continue
        place = ((shingles >> np.uint64(32)) * np.uint64(many)) >> np.uint64(32)  # rises with the sorted shingles
        size = np.bincount(place.astype(np.int64), minlength=many)
        value = mixed(shingles)
        upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)))
        ends = np.cumsum(size)
        held = upto[ends] - upto[ends - size]
        salt = mixed(np.arange(many, dtype=np.uint64) + np.uint64(first << 32))
        kept = np.ones(many, bool)
        if spare // counts:
            kept[np.argpartition(size, spare // counts)[: spare // counts]] = False
        keys.append(mixed(held + salt)[kept])
        if counts == 2:
            inside = place.astype(np.int64)
            keys.append(mixed(held[inside] - value + salt[inside])[kept[inside]])
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


CELLS = 2048


def parities(shingles: np.ndarray) -> bytes:
    """For each cell whether it holds an odd number of the set's shingles."""
    return np.packbits(np.bincount((mixed(shingles) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS) % 2 == 1).tobytes()


def possible_pairs(rows: dict[str, np.ndarray], percent: int, every: bool) -> tuple[np.ndarray, np.ndarray] | None:
    """Of sets in different groups, the pairs that the parities allow to be similar; unless ``every``, only each set's nearest."""
    cells = np.frombuffer(b"".join(rows["cells"]), np.uint64).reshape(len(rows["name"]), -1)
    name, group, n, side = rows["name"], rows["group"], rows["n"], rows["side"]
    if group.min() == group.max():
        return None
    groups, of = np.unique(group, return_inverse=True)
    outside = np.flatnonzero(of != np.bincount(of, minlength=len(groups)).argmax())  # each wanted pair has one outside the largest group
    a, b = [], []
    for i in range(0, len(outside), 64):
        part = outside[i : i + 64]
        apart = np.bitwise_count(cells[part, None] ^ cells[None]).sum(2, dtype=np.int64)
        fits = ((100 + percent) * apart <= (100 - percent) * (n[part, None] + n[None])) & (group[part, None] != group[None])
        if side.min() != side.max():
            fits &= side[part, None] != side[None]
        if not every:
            nearest = np.where(fits, apart, CELLS + 1).argmin(1)
            rows_, cols = np.flatnonzero(fits[np.arange(len(nearest)), nearest]), nearest
            cols = cols[rows_]
        else:
            rows_, cols = np.nonzero(fits)
        a.append(name[part][rows_])
        b.append(name[cols])
    a, b = np.concatenate(a), np.concatenate(b)
    pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b))), axis=1)
    return (pairs[0], pairs[1]) if len(a) else None


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def jaccard_groups(docs: DataFrame, percent: int = 85, width: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``n_shingles`` and ``component_id``, the smallest key reachable by links.

    Rows link when their shingles' Jaccard similarity is at least ``percent``
    / 100. ASCII letters are lower-cased and words end at ASCII white space.
    Null texts and texts without words have no shingles and link with nothing.
    Keys are whole numbers; rows that repeat a key are rows of their own, and a
    row without a key takes part and gets the smallest key of its group.
    ``docs`` must give its rows in the same order when a lost part is read
    again, as stored tables do.
    """

    named = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("digest"))
    shards = max(8, 4 * docs.rdd.getNumPartitions())
    row = ("key", "digest", "n", "name", "spot", "cells")
    nothing = (*row, "shard", "first", "segments", "owners")

    def read(batches):
        """A row for each text, in any shard; the segments of its set go out in bulk, as 32 bits beside the shard and a 16-bit number of the set."""
        seen, keys, sizes, first = set(), [], [], TaskContext.get().partitionId() << 36

        def bulk():
            segments, owners = np.concatenate(keys), np.repeat(np.arange(len(keys), dtype=np.uint16), sizes)
            shard = ((segments >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            bounds = np.searchsorted(shard[order], np.arange(shards + 1))
            full = np.flatnonzero(np.diff(bounds))
            low, owners = segments[order].astype(np.uint32), owners[order]
            cut = [slice(bounds[i], bounds[i + 1]) for i in full]
            blank = {name: [None] * len(full) for name in nothing}
            return blank | {"shard": full, "first": [first] * len(full), "segments": [low[c].tobytes() for c in cut], "owners": [owners[c].tobytes() for c in cut]}

        for batch in slices(batches):
            sets, names, spots, cells = shingle_sets(batch["text"], width), [], [], []
            for shingles in sets:
                name = int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None
                names.append(name)
                if name is None or name in seen:  # a set that this task has met before needs no second entry
                    spots.append(None)
                    cells.append(None)
                    continue
                seen.add(name)
                if len(keys) == 65536:
                    yield bulk()
                    keys, sizes, first = [], [], first + 65536
                spots.append(first + len(keys))
                cells.append(parities(shingles))
                keys.append(segment_keys(shingles, percent))
                sizes.append(len(keys[-1]))
            yield {name: [None] * len(sets) for name in nothing} | {"key": batch["key"], "digest": batch["digest"], "n": [len(s) for s in sets], "name": names, "spot": spots, "cells": cells, "shard": np.arange(len(sets)) % shards}
            if sum(sizes) > 1_000_000:
                yield bulk()
                keys, sizes, first = [], [], first + 65536
        if keys:
            yield bulk()

    def crowded(batches):
        """The rows as they came, and segments that more than one entry has, with these entries; a shard is held at a time."""

        def found(shard, parts):
            segments = np.concatenate([np.frombuffer(low, np.uint32) for _, low, _ in parts])
            spots = np.concatenate([first + np.frombuffer(owners, np.uint16).astype(np.int64) for first, _, owners in parts])
            order = np.argsort(segments)
            segments = segments[order]
            same = segments[1:] == segments[:-1]
            hit = np.flatnonzero(np.append(same, False) | np.append(False, same))
            for some in np.split(hit, range(200_000, len(hit), 200_000)):
                blank = {name: pa.nulls(len(some)) for name in row}
                yield blank | {"segment": (np.int64(shard) << 32) + segments[some].astype(np.int64), "spot": spots[order[some]]}

        last, parts = None, []
        for batch in batches:
            bulk = batch["segments"].is_valid()
            texts = batch.select(row).filter(pc.invert(bulk))
            yield {name: texts[name] for name in row} | {"segment": pa.nulls(len(texts))}
            for i in np.flatnonzero(bulk).tolist():
                shard = batch["shard"][i].as_py()
                if shard != last and parts:
                    yield from found(last, parts)
                    parts = []
                last = shard
                parts.append((batch["first"][i].as_py(), batch["segments"][i].as_buffer(), batch["owners"][i].as_buffer()))
        if parts:
            yield from found(last, parts)

    kind = "key long, digest long, n long, name long, spot long, cells binary, shard int, first long, segments binary, owners binary"
    # The segments are most of the data, so they are only shuffled and never written to a table.
    # The number of parts is given, so that none are put together and a task reads few shards into memory.
    dealt = map_batches(named, read, kind).repartition(shards, "shard").sortWithinPartitions("shard")
    indexed = stored(map_batches(dealt, crowded, "key long, digest long, n long, name long, spot long, cells binary, segment long"), "shingle-sets")
    rows, met = indexed.where("segment is null").select(*row), indexed.where("segment is not null").select("segment", "spot")
    shared = stored(met.join(rows.select("spot", "name").where("spot is not null"), "spot").select("segment", "name").distinct(), "segment-sets")
    involved = rows.join(shared.select("name").distinct(), "name", "left_semi").groupBy("name", "n")
    involved = stored(involved.agg(F.min("digest").alias("digest"), F.max("cells").alias("cells")), "candidate-sets")

    def again(batches):
        for batch in slices(batches):
            yield {"name": batch["name"], "shingles": [s.tobytes() for s in shingle_sets(batch["text"], width)]}

    texts = named.select("digest", "text").join(small(involved.select("digest", "name")), "digest")
    sets = stored(map_batches(texts.select("name", "text"), again, "name long, shingles binary").groupBy("name").agg(F.any_value("shingles").alias("shingles")), "candidate-shingles")

    def verify(batches):
        for batch in batches:
            last, a, hits = None, None, []
            for one, left, right in zip(batch["a"].to_pylist(), batch["left"], batch["right"]):
                if one != last:
                    last, a = one, np.frombuffer(left.as_buffer(), np.uint64)
                hits.append(similar(a, np.frombuffer(right.as_buffer(), np.uint64), percent))
            found = batch.filter(pa.array(hits))
            yield {"a": found["a"], "b": found["b"]}

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        both = pairs.join(sets.select(F.col("name").alias("b"), F.col("shingles").alias("right")), "b")
        both = both.join(sets.select(F.col("name").alias("a"), F.col("shingles").alias("left")), "a")
        return stored(map_batches(both.select("a", "b", "left", "right"), verify, "a long, b long"), name)

    links = grouped = None
    for step, every in enumerate((False, False, True)):

        def meet(batches, every=every):
            for rows in sorted_groups(batches, ["segment", "low", "high"]):
                found = possible_pairs(rows, percent, every)
                if found is not None:
                    yield {"a": found[0], "b": found[1]}

        # near copies meet in many segments, so a part of the segments joins most groups early
        at = shared if every else shared.where(F.pmod(F.xxhash64("segment"), F.lit(16)) == step)
        if grouped is None:
            at = at.withColumn("group", F.col("name"))
        else:
            at = at.join(small(grouped), "name", "left").select("segment", "name", F.coalesce("component", "name").alias("group"))
        parted = at.groupBy("segment").agg(F.min("group").alias("first"), F.max("group").alias("last")).where("first != last")
        unsettled = stored(at.join(parted.select("segment"), "segment", "left_semi"), f"unsettled-{step}")
        candidates = unsettled.join(involved.drop("digest"), "name")
        pairs = stored(map_batches(in_blocks(candidates, ["segment"], "name"), meet, "a long, b long").distinct(), f"possible-pairs-{step}")
        found = verified(pairs, f"links-{step}")
        links = found if links is None else links.unionByName(found)
        grouped = stored(components(links), "jaccard-components").withColumnRenamed("node", "name")

    members = rows.select("key", "n", "name").join(grouped, "name", "left").withColumn("component", F.coalesce("component", "name"))
    first = members.where("component is not null").groupBy("component").agg(F.min("key").alias("first"))
    return members.join(first, "component", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("first", "key").alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = 80, width: int = 5, text: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of similar texts; columns as they were.

    Rows without words are similar to nothing and stay. ``docs`` must be a
    stored table, since its rows are told apart by their places in it.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = jaccard_groups(numbered, percent, width, "_row", text)
    copies = stored(groups.where("_row != component_id").select("_row"), "further-copies")
    return numbered.join(small(copies), "_row", "left_anti").drop("_row")
