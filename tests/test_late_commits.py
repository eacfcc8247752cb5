"""Publishing by commit time: every change once, late ones too, also after a stop."""

from __future__ import annotations

import json

import pytest
from helpers import diff, duck_rows, rows_of

from keyline import spec
from keyline.operators import sent_ids as SI
from keyline.plans import live
from keyline.sources import topic


def test_runs_match_reference_sql(spark, sf001, tmp_path):
    found = live.publish_late_commits_job(spark, sf001, str(tmp_path))
    got, want = rows_of(found.drop("value")), duck_rows(sf001, SI.LATE_COMMITS_SQL)
    assert got == want, diff(got, want)
    assert any(late for *_, late in got)
    assert all(json.loads(r.value)["action_id"] == r.action_id for r in found.limit(50).collect())
    assert rows_of(live.publish_late_commits_job(spark, sf001, str(tmp_path)).drop("value")) == want  # nothing is sent again


def test_a_stopped_run_sends_nothing_twice(spark, tmp_path, monkeypatch):
    changes = lambda ids: spark.createDataFrame([(i, i % 4, "A", "B", None, "C", 1, "INSERT") for i in ids], spec.CHANGELOG_DDL)
    first, later = [1, 5, 32768, 32769, 10**12], [2, 40000, 10**12 - 1]  # numbers at the edges of the bitmaps
    publisher = live.CommitPublisher(spark, str(tmp_path))
    publisher.run(changes(first), 1)
    with monkeypatch.context() as stop:
        stop.setattr(SI, "bitmaps", lambda *_: 1 / 0)  # stopped after publishing, before the numbers are remembered
        with pytest.raises(ZeroDivisionError):
            publisher.run(changes(first + later), 2)
    live.CommitPublisher(spark, str(tmp_path)).run(changes(first + later), 2)
    live.CommitPublisher(spark, str(tmp_path)).run(changes(first + later), 2)
    sent = topic.read_topic(spark, f"{tmp_path}/topic").collect()
    assert sorted(json.loads(bytes(r.value))["action_id"] for r in sent) == sorted(first + later)
    assert len({(r.partition, r.offset) for r in sent}) == len(sent)
