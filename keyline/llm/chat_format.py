"""Format conversations for training and read them back.

The template marks each turn with control strings. Where a text or role holds one of them, a
backslash goes after its first character (and one more if some are there already), so
a text can't fake a turn and every text can be restored exactly.

Defined results: rows are taken by turn (equal turns by role and text, null first);
null texts and roles are empty; rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.chat_template import compile_template
from keyline.llm.packing import batch

CONTROLS = ("[INST]", "[/INST]", "</s>")
TEMPLATE = (
    "{% for turn in turns %}[INST]{{ turn.role }}[/INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text }}{% end %}{% else %}{{ turn.text }}{% end %}"
    "</s>{% end %}"
)

_REST = "(?=" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")"
_FIRST = "([" + re.escape("".join(sorted({c[0] for c in CONTROLS}))) + "])"
_PLAIN = re.compile(_FIRST + r"(\\*)" + _REST)
_ESCAPED = re.compile(_FIRST + r"\\(\\*)" + _REST)
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.S)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    template: str = TEMPLATE,
) -> DataFrame:
    """``id, formatted, loss_spans``: one row per conversation; spans are in characters of ``formatted``."""
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    talks = rows.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = talks.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for part in batches:
            for some in (part.slice(i, 500) for i in range(0, part.num_rows, 500)):
                done = [
                    render({"turns": [{"role": escape(t["role"] or ""), "text": escape(t["text"] or "")} for t in turns]})
                    for turns in some.column("turns").to_pylist()
                ]
                spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in done], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield batch(id=some.column("id"), formatted=pa.array([t for t, _ in done], pa.string()), loss_spans=spans)

    return talks.mapInArrow(run, f"id {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_back(formatted: str, spans: list[tuple[int, int]]) -> tuple[list[tuple[str, str]], list[str]]:
    """Role and text of every turn of the standard template, and the texts to learn from."""
    turns = [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]
    return turns, [unescape(formatted[a:b]) for a, b in spans]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Lengths and hashes of what :func:`format_conversations` wrote, to compare it with its source."""
    kind = formatted.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            rows = []
            for text, spans in zip(part.column("formatted"), part.column("loss_spans")):
                turns, learned = read_back(text.as_py(), [(s["start"], s["end"]) for s in spans.as_py()])
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                loss = "".join(learned)
                rows.append((len(turns), _sha(said), len(loss), _sha(loss), len(text.as_py())))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield batch(id=part.column("id"), **{n: pa.array(c, t) for n, c, t in zip(names, columns, types)})

    return formatted.mapInArrow(run, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
