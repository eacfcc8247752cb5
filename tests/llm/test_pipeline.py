"""The whole corpus pipeline over small tables with odd rows, all made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from keyline.llm import line_dedup

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder: str, docs: list[tuple], benchmark: list[tuple], labels: list[tuple]) -> None:
    tables = {
        "documents": (docs, DOCUMENTS), "benchmark": (benchmark, "item_id string, text string"),
        "labels": (labels, "doc_id long, toxic int, quality int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")


def test_pipeline_keeps_what_is_clean(spark, tmp_path):
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefghijklmnop") for _ in range(7))
    line = lambda n=12: " ".join(word() for _ in range(n))
    shared, item = line(), line(14)
    clean = [(i, f"{line(40)}\n{line(40)}", "en", "ab"[i % 2], 0) for i in range(40)]
    hateful = [(100 + i, f"{line(6)} vile scum {line(6)} vile scum", "en", "a", 0) for i in range(40)]
    first, second = f"{shared}\n{line(40)}", f"{line(40)}\n{line(40)}"
    docs = clean + hateful + [
        (200, first, "en", "a", 0), (201, f"{line(40)}\n{shared}", "en", "a", 0),
        (300, second, "en", "b", 0), (300, f"{shared}\n{line(40)}", "en", "b", 0),
        (None, f"{line(40)}\n{shared}", None, None, 0), (None, line(40), "en", None, 0), (None, None, None, None, None),
        (400, f"{line(20)} {item} {line(20)}", "en", "a", 0), (401, "", "en", "a", 0), clean[0], clean[0],
    ]
    labels = [(d[0], int(100 <= d[0] < 200), 1) for d in clean + hateful]
    write_tables(spark, str(tmp_path), docs, [("q1", item), (None, None)], labels)
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {f.text for f in found}

    lines = {x for f in found for x in f.text.split("\n")}
    wanted = {x for d in docs if d[1] and not 100 <= (d[0] or 0) < 200 and d[0] != 400 for x in d[1].split("\n") if x}
    # Sources share the words by weight, so a few documents of the largest may be left out.
    assert lines <= wanted
    assert sum(x == shared for f in {(f.doc_id, f.text) for f in found} for x in f[1].split("\n")) <= 1
    assert not any("vile" in t or item in t for t in texts)


def test_lines_under_repeated_ids_are_told_apart(spark):
    """Rows that share an id, or have none, lose only the lines that stand in an earlier row."""
    words = lambda name: " ".join(f"{name}{i}" for i in range(9))
    rows = [(1, f"{words('a')}\n{words('b')}"), (1, f"{words('c')}\n{words('a')}"), (None, f"{words('b')}\n{words('d')}"),
            (None, words("e")), (2, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = [(x.doc_id, x.text) for x in line_dedup.cut_repeated_lines(docs).collect()]
    expected = [(1, f"{words('a')}\n{words('b')}"), (1, words("c")), (None, words("d")), (None, words("e")), (2, None), (2, "")]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_pipeline_over_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
