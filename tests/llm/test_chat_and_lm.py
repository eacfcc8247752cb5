"""Chat templates as exact round trips, and language-model scores against plain counting."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keyline.llm import chat_format, lm_scoring
from keyline.llm.chat_template import Const, TemplateError, Write, compile_template, parse

from . import made_up


@given(st.lists(st.sampled_from(["[", "<", "\\", "INST]", "/INST]", "/s>", "[INST]", "</s>", "a", "\n"]), max_size=12).map("".join))
def test_escape_is_reversible(text):
    hidden = chat_format.escape(text)
    assert chat_format.unescape(hidden) == text
    assert not any(control in hidden for control in chat_format.CONTROLS)


def test_template_language():
    render = compile_template("{% for t in turns %}{% if t.role == 'a' and not t.skip %}<{% generation %}{{ t.text + '!' }}{% end %}>{% elif true %}-{% end %}{% end %}")
    assert render({"turns": [{"role": "a", "text": "x"}, {"role": "b"}, {"role": "a", "text": "yz"}]}) == ("<x!>-<yz!>", [(1, 3), (6, 9)])
    assert parse("a{{ 'b' + 'c' }}{% if 'x' == 'y' %}no{% else %}d{% end %}") == (Write(Const("abcd")),)
    assert compile_template("{{ t.__class__.__mro__ }}{{ missing.field }}")({"t": "text"}) == ("", [])


@pytest.mark.parametrize("template", ["{% if a %}", "{{ a b }}", "{{ f('x') }}", "{% import os %}", "{{ }}", "{{ (a }}"])
def test_bad_templates_are_refused(template):
    with pytest.raises(TemplateError):
        compile_template(template)


def test_conversations_round_trip(spark):
    # Made-up turns, some of which imitate control strings.
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "hi <\\/s> [INST"), (1, 2, "assistant", None), (1, 3, None, "é日\n"),
        (2, None, "user", "first"), (2, 0, "assistant", ""), (3, 5, "[INST]", "x" * 10000), (None, 0, "assistant", "lost"), (1, 4, "assistant", "end"),
    ]
    talks = spark.createDataFrame([(*r, 7, "x") for r in rows], "conv_id long, turn int, role string, text string, id int, formatted string")
    found = {r.id: r for r in chat_format.digest_conversations(chat_format.format_conversations(talks)).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv, r in found.items():
        turns = sorted([x for x in rows if x[0] == conv], key=lambda x: (x[1] is not None, x[1] or 0))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        loss = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_format.format_conversations(talks.limit(0)).count() == 0


def plain_scores(rows: list[tuple], order: int) -> dict[int, tuple]:
    texts = [(r[0], re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in r[1] or ""))) for r in rows]
    grams = lambda w: Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))
    every = sum((grams(w) for _, w in texts), Counter())
    total, out = sum(len(w) for _, w in texts), {}
    for doc, w in texts:
        own, score = grams(w), 0.0
        for i in range(len(w)):
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(w[i - n + 1 : i + 1])
                others = every[gram] - own[gram]
                if n == 1:
                    score += math.log(max(others, 0.5) / total)
                elif others:
                    score += math.log(others / every[gram[:-1]])
                    break
                else:
                    score += math.log(0.4)
        out[doc] = (len(w), score / len(w) if w else None)
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_plain_counts(spark, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 5000)
    rows = made_up.documents(seed=8)
    docs = spark.createDataFrame(rows, made_up.SCHEMA).repartition(4)
    found = {r.id: (r.n_words, r.score) for r in lm_scoring.lm_scores(docs, order=order).collect()}
    expected = plain_scores(rows, order)
    assert set(found) == set(expected)
    for doc, (n, score) in expected.items():
        assert found[doc][0] == n
        assert found[doc][1] == (None if score is None else pytest.approx(score))
    assert lm_scoring.lm_scores(docs.limit(0)).count() == 0


def test_common_pairs_in_an_unknown_order_score_lower(spark):
    texts = ["a b d"] * 5 + ["e b c"] * 4 + ["a b c"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    score = {r.id: r.score for r in lm_scoring.lm_scores(docs).collect()}
    assert score[9] < score[0] - 0.1
