"""The corpus pipeline on documents made up for the test, and the pair operators' edge cases."""

import random

import corpus_pipeline
from wattlens.llm import decontamination, jaccard_join, vector_links

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=120):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("etaoinshrdlu", k=pick.randint(3, 9))) for _ in range(words))


def test_similar_texts_are_grouped_through_others(spark):
    words = prose(1, 200).split()
    edits = [" ".join([*words[: 200 - 12 * k], *prose(2).split()[: 12 * k]]) for k in range(4)]
    rows = [(7, edits[0]), (3, edits[1]), (9, edits[2]), (5, edits[0].upper()), (4, prose(3)), (2, None), (1, " \n"), (8, "two words"), (6, "Two  WORDS"), (None, edits[3])]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {7: (197, 3), 3: (197, 3), 9: (197, 3), 5: (197, 3), None: (197, 3), 4: (117, 4), 2: (0, 2), 1: (0, 1), 8: (1, 6), 6: (1, 6)}


def test_vectors_that_link_with_nothing(spark):
    one = [1.0, 0.0, 0.5]
    rows = [(5, one, 1), (3, [2.0, 0.0, 1.0], 1), (4, one, 2), (6, one, None), (7, None, 1), (8, [0.0] * 3, 1), (9, [1.0, None, 0.5], 1), (10, [float("inf"), 0.0, 1.0], 1), (11, [*one, 0.0], 1), (5, one, 1)]
    got = sorted(tuple(r) for r in vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect())
    alone = [(i, 0, i, True) for i in (4, 6, 7, 8, 9, 10, 11)]
    assert got == sorted([(3, 2, 3, True), (5, 2, 3, False), (5, 2, 3, False), *alone])


def test_large_groups_are_compared_in_blocks(spark):
    rows = [(i, [1.0, i / 10_000], 1) for i in range(60)] + [(100 + i, [-1.0, i / 10_000], 1) for i in range(5)]
    got = vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=10).collect()
    assert {(r.vec_id < 100, r.n_links, r.component_id) for r in got} == {(True, 59, 0), (False, 4, 100)}


def test_items_inside_long_documents(spark):
    item = prose(5, 30)
    words = item.split()
    items = spark.createDataFrame([(1, item), (2, prose(6, 40)), (3, None), (4, "short one")], "item_id long, text string")
    long = prose(7, 20_000)
    rows = [(1, f"{long} {item.upper()}\n{long}"), (2, long), (3, " ".join([prose(8), *words[:26], prose(9)])), (4, " ".join([prose(8), *words[:20], prose(9)])), (5, None), (6, "Short  one"), (None, item), (1, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc), r.item, round(r.containment, 2)) for r in decontamination.contained_items(docs, items).collect())
    assert got == [("1", 1, 1.0), ("3", 1, 0.85), ("6", 4, 1.0), ("None", 1, 1.0)]
    assert sorted(r.doc_id for r in decontamination.without_items(docs, items).collect()) == [2, 4, 5]
    assert decontamination.contained_items(docs.where("false"), items).count() == 0


def test_short_items_inside_long_documents(spark):
    items = spark.createDataFrame([(1, "Quartz zebra"), (2, "one quick zebra jumps"), (3, "xylophone")], "item_id long, text string")
    rows = [(1, f"{prose(1)} quartz  ZEBRA {prose(2)}"), (2, f"{prose(1)} quartz {prose(2)} zebra"), (3, f"{prose(3)} one quick zebra jumps xylophone"), (4, "quartz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc, r.item, r.containment) for r in decontamination.contained_items(docs, items).collect())
    assert got == [(1, 1, 1.0), (3, 2, 1.0), (3, 3, 1.0)]


def test_pipeline_steps_take_effect(spark, small_dir):
    item = corpus_pipeline.table(spark, small_dir, "benchmark").first().text
    docs = corpus_pipeline.table(spark, small_dir, "documents")
    # Made-up documents: a copy, one with a benchmark item and one with a false password.
    added = [(9001, prose(1)), (9002, prose(1)), (9003, f"{prose(2)} {item} {prose(3)}"), (9004, f"{prose(4)} password=abcdef123456 end"), (None, None)]
    docs = docs.unionByName(spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in added], DOCS))
    steps = dict(corpus_pipeline.STAGES)
    left = steps["near_duplicates"](spark, docs, small_dir)
    assert left.columns == docs.columns and left.where("doc_id in (9001, 9002)").count() == 1
    left = steps["decontamination"](spark, left, small_dir)
    assert left.columns == docs.columns and left.where("doc_id >= 9003").count() == 1
    masked = steps["secrets"](spark, left, small_dir)
    assert masked.count() == left.count() and masked.where("doc_id = 9004").first().text.endswith("[secret] end")
    assert steps["quality"](spark, docs.where("false"), small_dir).count() == 0


def test_pipeline_runs(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert rows and all(len(r.ids) == r.length for r in rows)
