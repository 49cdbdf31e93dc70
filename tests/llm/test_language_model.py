"""The bigram model against a direct computation with dictionaries."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wattlens.llm import jobs, language_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def direct(train, texts):
    tokens = [["<s>", *WORD.findall((t or "").translate(LOWER)), "</s>"] for t in train]
    pairs = Counter(p for t in tokens for p in zip(t, t[1:]))
    single, context = Counter(w for t in tokens for w in t[1:]), Counter(w for t in tokens for w in t[:-1])
    before, after = Counter(b for _, b in pairs), defaultdict(list)
    for (a, _), n in pairs.items():
        after[a].append(n)
    of = [language_model.discounts([sum(n == k for n in c.values()) for k in range(1, 5)]) for c in (pairs, before)]
    total, many, size = sum(single.values()), len(single), len(pairs)
    left = sum(of[1][min(n, 3)] for n in before.values()) / size / (many + 1)

    def single_p(w):
        n = before[w]
        return (n - of[1][min(n, 3)]) / size + left

    def p(a, b):
        if not context[a]:
            return single_p(b)
        n = pairs[a, b]
        return (n - of[0][min(n, 3)]) / context[a] + sum(of[0][min(n, 3)] for n in after[a]) / context[a] * single_p(b)

    out = []
    for text in texts:
        t = ["<s>", *WORD.findall((text or "").translate(LOWER)), "</s>"]
        base = sum(math.log10((single[w] + 0.1) / (total + 0.1 * (many + 1))) for w in t[1:])
        out.append((len(t) - 1, sum(single[w] > 0 for w in t[1:]), base, sum(math.log10(p(a, b)) for a, b in zip(t, t[1:]))))
    return total, out, p, [*single]


def test_scores_equal_the_direct_computation(spark, small_dir):
    docs = jobs.table(spark, small_dir, "documents").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, ""), (None, "The unseen 中文 word"), (-1, None)], docs.schema))
    rows = docs.withColumn("held", language_model.unseen("doc_id")).collect()
    total, want, p, words = direct([r.text for r in rows if not r.held], [r.text for r in rows])
    model = language_model.train(docs.where(~language_model.unseen("doc_id")), shards=3)
    assert (model.tokens, model.words) == (total, len(words))
    got = language_model.score_texts(docs, model).collect()

    def order(row):
        return str(row[0]), row[1]

    want = sorted([(r.doc_id, *w) for r, w in zip(rows, want)], key=order)
    got = sorted([(r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in got], key=order)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3:] for g in got], [w[3:] for w in want], rtol=1e-9)
    for a in ("the", "never seen", "<s>"):
        assert sum(p(a, b) for b in [*words, "unknown"]) == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = language_model.train(docs.where("false"))
    assert language_model.score_texts(docs, model).first().score == 0


def test_unseen_documents_score_higher_than_by_single_words(spark, medium_dir):
    held = jobs.document_scores(spark, medium_dir).where("held_out").selectExpr("sum(score) s", "sum(base_score) b").first()
    assert held.s > held.b
