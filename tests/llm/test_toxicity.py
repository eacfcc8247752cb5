"""Toxicity scores on made-up texts: accuracy on rows that training never saw, and odd rows."""

from __future__ import annotations

import random

from keyline.llm import toxicity

from . import made_up


def test_held_out_accuracy_and_odd_rows(spark):
    # "zorgle" and "fnip drab" are invented words that stand for insults.
    r = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        words = [r.choice("red green blue tall small old new tree river stone".split()) for _ in range(r.randint(5, 60))]
        bad = i % 4 == 0
        if bad:
            words.insert(r.randrange(len(words)), r.choice(["Zorgle", "fnip drab"]))
        rows.append((i, " ".join(words), "en", "s", 0, "", ""))
        labels.append((i, int(bad)))
    odd = [(1000 + i, t, "en", "s", 0, "", "") for i, t in enumerate([None, "", "zorgle " * 50000])]
    docs = spark.createDataFrame(rows + odd, made_up.SCHEMA).repartition(4)
    known = spark.createDataFrame([x for x in labels if x[0] < 400] + [(None, 1), (5000, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, known)
    found = {x.row.doc_id: x.toxicity for x in toxicity.score(docs, model).collect()}
    assert len(found) == 603
    right = sum((found[i] >= toxicity.THRESHOLD) == bool(bad) for i, bad in labels if i >= 400)
    assert right >= 195
    assert found[1000] == found[1001] < toxicity.THRESHOLD < found[1002]
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == {i for i, s in found.items() if s < toxicity.THRESHOLD}
    again = toxicity.fit(docs.repartition(2), known)
    assert (again.weights == model.weights).all() and again.bias == model.bias


def test_no_labels(spark):
    docs = spark.createDataFrame(made_up.documents(), made_up.SCHEMA)
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {x.toxicity for x in toxicity.score(docs, model).collect()} == {0.5}
    assert toxicity.score(docs.limit(0), model).count() == 0
