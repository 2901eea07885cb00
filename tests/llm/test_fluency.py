"""The language model against a plain version with dictionaries, and on texts it has not seen."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.llm import fluency
from squall.sources.tables import read_table

ODD = [None, "", " ", "\n\t\x0b", "é", "A a  B b", "a\x00b", "word " * 3000]


def words_of(text):
    for space in "\t\n\x0b\x0c\r":
        text = (text or "").replace(space, " ")
    text = "".join(c.lower() if c.isascii() else c for c in text)
    return [w for w in text.split(" ") if w] + ["</s>"]


def grams_of(words, size):
    marked = ["</s>", *words]
    return [tuple(marked[max(0, i + 1 - size + 1) : i + 2]) for i in range(len(words))]


def plain_scores(texts, training, order):
    """Scores by their definition; only the fit of the weights is the library's."""
    tokens = [words_of(t) for t in texts]
    counts = [Counter(g for t, known in zip(tokens, training) if known for g in (grams_of(t, n) if n > 1 else [(w,) for w in t]))
              for n in range(1, order + 1)]
    total, distinct = sum(counts[0].values()), len(counts[0])
    weights = []

    def walk(words, own, upto):
        size = sum(own[0].values())
        grams = [[(w,) for w in words]] + [grams_of(words, n) for n in range(2, order + 1)]
        for i, w in enumerate(words):
            count = lambda level, gram: counts[level][gram] - own[level][gram]
            below = (count(0, (w,)) + 0.5) / (total - size + 0.5 * (distinct + 1))
            for level in range(1, upto + 1):
                context = count(level - 1, grams[level - 1][i - 1]) if i else count(0, ("</s>",))
                ratio = count(level, grams[level][i]) / max(context, 1)
                bucket = context.bit_length()
                if level > len(weights):
                    yield bucket, ratio / below
                    break
                below = weights[level - 1][bucket] * ratio + (1 - weights[level - 1][bucket]) * below
            else:
                yield below

    nothing = [Counter()] * order
    for level in range(1, order):
        cells = defaultdict(int)
        for t, known in zip(tokens, training):
            own = [Counter([(w,) for w in t])] + [Counter(grams_of(t, n)) for n in range(2, order + 1)]
            for bucket, ratio in walk(t, own, level) if known else ():
                if bucket:
                    octave = min(max(math.log2(ratio), -fluency.OCTAVES), fluency.OCTAVES) if ratio else 0
                    cells[bucket, 1 + round((octave + fluency.OCTAVES) * fluency.BINS_PER_OCTAVE) if ratio else 0] += 1
        keys = np.array(sorted(cells), np.int64).reshape(-1, 2)
        weights.append(fluency.fit_weights(keys[:, 0], keys[:, 1], np.array([cells[tuple(k)] for k in keys], np.int64)))
    known = [sum(counts[0][(w,)] > 0 for w in t) for t in tokens]
    single = [sum(math.log10((counts[0][(w,)] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t) for t in tokens]
    mixed = [sum(math.log10(p) for p in walk(t, nothing, order - 1)) for t in tokens]
    return [(len(t), k, total, s, m) for t, k, s, m in zip(tokens, known, single, mixed)]


@pytest.mark.parametrize("order,tasks_of", [(1, 1 << 22), (2, 100), (3, 1 << 22)])
def test_scores_match_their_definition(spark, monkeypatch, order, tasks_of):
    monkeypatch.setattr(fluency, "GRAMS_PER_TASK", tasks_of)
    draw = random.Random(order)
    texts = [" ".join(draw.choice("a b c d e f g Hh".split()) for _ in range(draw.randint(0, 60))) for _ in range(40)] + ODD
    training = [i % 3 != 1 for i in range(len(texts))]
    rows = [(i if i % 7 else None, t, known, str(i)) for i, (t, known) in enumerate(zip(texts, training))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean, id string").repartition(3)
    got = fluency.score_texts(docs, F.col("known"), order).collect()
    want = plain_scores(texts, training, order)
    expected = sorted((r[0] is None, r[0] or 0, *w) for r, w in zip(rows, want))
    found = sorted((r[0] is None, r[0] or 0, *r[1:]) for r in got)
    assert len(found) == len(expected)
    for a, b in zip(found, expected):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-9, abs=1e-9)


def test_no_documents_and_no_training(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert fluency.score_texts(docs, F.lit(True)).count() == 0
    docs = spark.createDataFrame([("a", "x y"), ("b", None)], "doc_id string, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in fluency.score_texts(docs, F.lit(None).cast("boolean")).collect()}
    assert got == {"a": (3, 0, 0, 0.0, 0.0), "b": (1, 0, 0, 0.0, 0.0)}


def test_unseen_texts_are_likelier_than_by_single_words(spark, data_root):
    rows = fluency.score_documents(spark, f"{data_root}/sf0.01").where("held_out").agg(
        F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert rows[2] > 100 and rows[0] > 0.9 * rows[1]
    assert read_table(spark, f"{data_root}/sf0.01", "documents").count() == fluency.score_documents(spark, f"{data_root}/sf0.01").count()
