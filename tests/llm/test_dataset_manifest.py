"""Manifests and proofs, held against a tree that is built level by level."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlens.llm.dataset_manifest import append_log, folded_root, part_proofs, place, proofs, record_digest, write_manifest
from wattlens.llm.storage import new_folder


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(leaves, height=0):
    """All levels of a tree, the leaves first."""
    out = [leaves]
    while len(out[-1]) > 1 or len(out) <= height:
        out.append([digest(*out[-1][i : i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(tree, index):
    for level in tree[:-1]:
        yield from (level[i] for i in range(index & ~1, min((index & ~1) + 2, len(level))) if i != index)
        index >>= 1


@pytest.mark.parametrize("leaves", [*range(1, 20), 64, 100])
def test_places_in_the_log(leaves):
    for height in {(leaves - 1).bit_length(), 7}:
        tree = levels([digest(str(i)) for i in range(leaves)], height)
        log = append_log(tree[0], height)
        nodes = [log[i : i + 32].hex() for i in range(0, len(log), 32)]
        assert len(nodes) == sum(map(len, tree))
        for level, row in enumerate(tree):
            assert [nodes[i] for i in place(level, np.arange(len(row)), leaves)] == row
        found, lefts, rights = part_proofs(log, leaves, height)
        for i in range(leaves):
            assert found[i].decode() == tree[0][i]
            assert [s.decode() for pair in zip(lefts, rights) for s in (pair[0][i], pair[1][i]) if s] == list(siblings(tree, i))


def text(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("size", [4, 1024])
def test_manifest_of_odd_records(spark, size):
    pick = random.Random(4)
    rows = [(i * 7 - 50, pick.choice(["é" * i, None, ""]), pick.choice(["en"] * 6 + ["", None, "é", "z"]), "x") for i in range(150)]
    rows += [(None, "no key", "en", "x"), *[(3, "copy", "en", "x")] * 9, (8, "alone", "one", "x")]
    pick.shuffle(rows)
    records = spark.createDataFrame(rows, "doc_id long, text string, lang string, tree string")
    folder = new_folder(spark, "test-manifest")
    write_manifest(records.withColumn("digest", record_digest(F.col("doc_id"), F.col("text"))), folder, keep=("doc_id", "lang", "tree"), size=size)
    got = proofs(spark, folder)
    assert got.columns == ["doc_id", "lang", "tree", "leaf", "subroot", "root", "steps"]
    got = got.withColumn("folded", folded_root(F.col("leaf"), F.col("steps"))).withColumn("false", folded_root(F.sha2("leaf", 256), F.col("steps"))).collect()

    groups = {}
    for doc, content, lang, _ in rows:
        groups.setdefault(lang, []).append((doc is not None, doc or 0, digest(text(doc), text(content))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    top = levels([trees[g][-1][0] for g in names])
    want = []
    for at, g in enumerate(names):
        for i, (known, doc, leaf) in enumerate(sorted(groups[g])):
            want.append((str(g), str(doc if known else None), leaf, trees[g][-1][0], top[-1][0], "".join([*siblings(trees[g], i), *siblings(top, at)])))
    assert sorted((str(r.lang), str(r.doc_id), r.leaf, r.subroot, r.root, "".join(s.left + s.right for s in r.steps)) for r in got) == sorted(want)
    assert all(r.folded == r.root != r.false for r in got)


def test_no_records_and_one(spark):
    records = spark.createDataFrame([(1, digest("a"), None)], "doc_id long, digest string, lang string")
    for rows in (records.where("false"), records):
        folder = new_folder(spark, "test-manifest")
        write_manifest(rows, folder)
        assert [(r.leaf, r.subroot, r.root, r.steps) for r in proofs(spark, folder).collect()] == [(digest("a"),) * 3 + ([],)] * rows.count()
