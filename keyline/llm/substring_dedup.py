"""Remove text that already stands in an earlier document.

Every byte covered by a ``WIDTH``-byte string that also starts in a document with a
smaller id is removed. Strings are judged on the input and never cross documents.

Sorting all suffixes would move each text many times. Instead suffixes are sampled by
content: of the 16-byte strings inside a window of ``WIDTH`` bytes, the one with the
smallest hash is the window's anchor. Equal windows have equal anchors at equal places,
so windows are grouped by anchor without missing a match, and about one
position in 18 is an anchor.

Documents are dealt into blocks. First the blocks learn which of their anchors occur in
several documents, from hashes alone. Then they send the bytes around those anchors, which are
compared window by window. Each block settles what repeats among its own texts, and sends a
passage only for the smallest id that holds it.

Many different passages can surround one anchor, as where a notice that a third of all documents
share is followed by text of their own. Such passages are split: a block sends their windows,
each for the smallest id only and dealt by the window's own hash, so no anchor fills a task.

Ids must be integers and unique. Defined results: a null text is empty and has nothing to remove; a
text without an id stays whole and is no source of matches; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.packing import cuts, pack, pack_keys, take_spans, unpack, unpack_all
from keyline.llm.text_arrays import chunks, mix, sorted_distinct, span_hashes

WIDTH = 50
ANCHOR = 16
#: Text bytes in a block; longer texts are read in overlapping pieces of this size.
BLOCK_BYTES = 4 << 20
PIECE_BYTES = 1 << 18
#: Windows that a task compares at a time, but at least all of one anchor.
WINDOWS_AT_ONCE = 1 << 18
#: Anchors that stand in more places are compared by single windows.
CROWDED = WINDOWS_AT_ONCE // (WIDTH - ANCHOR + 1)

_PLACE = np.uint64((1 << 23) - 1)
_A, _B = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)
_PACKED = [np.int64, np.int32, np.uint8, np.uint8, np.uint8]


def _anchor_hash(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return mix(low * _A + (high ^ (low >> np.uint64(31))) * _B)


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window and anchor position of each run of windows that share an anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < WIDTH:
        return none, none, none
    x = data.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | (x[step:] << np.uint64(8 * step))
    low = (_anchor_hash(x[:-8], x[8:]) & ~_PLACE) | np.arange(len(x) - 8, dtype=np.uint64)
    width, size = WIDTH - ANCHOR + 1, 1
    while size < width:
        step = min(size, width - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(low)]
    windows = np.flatnonzero(np.arange(WIDTH, len(low) + WIDTH) <= ends)
    if not len(windows):
        return none, none, none
    anchors = (low[windows] & _PLACE).astype(np.int64)
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (windows[1:] != windows[:-1] + 1))
    firsts = np.flatnonzero(new)
    return windows[firsts], windows[np.append(firsts[1:], len(windows)) - 1], anchors[firsts]


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans, as disjoint spans in order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[first], reach[np.append(first[1:], len(starts)) - 1]


def _pieces(column: pa.Array, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Bytes, offsets and ids of whole texts, and the place of the first byte in its text."""
    for chunk in chunks(column, PIECE_BYTES):
        own = ids[chunk.first_row : chunk.first_row + len(chunk.offsets) - 1]
        if len(chunk.data) <= 2 * PIECE_BYTES:
            yield chunk.data, chunk.offsets, own, 0
            continue
        for i, (a, b) in enumerate(zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist())):
            for at in range(0, max(1, b - a - WIDTH + 1), PIECE_BYTES):
                part = chunk.data[a + at : min(b, a + at + PIECE_BYTES + WIDTH - 1)]
                yield part, np.array([0, len(part)]), own[i : i + 1], at


def _by_anchor(passages: list[np.ndarray], all_anchors: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, places, lengths and bytes of the passages around a few anchors at a time.

    Equal windows have equal anchors, so none is missed. Anchors of one id only are left out unless ``all_anchors``.
    """
    ids, places, lengths, anchors, data = passages
    lengths, begins = lengths.astype(np.int64), np.zeros(len(lengths), np.int64)
    np.cumsum(lengths[:-1], out=begins[1:])
    key = _hash_at(data, begins + anchors)
    order = np.argsort(key)
    at = cuts(key[order])
    wanted = np.minimum.reduceat(ids[order], at[:-1]) != np.maximum.reduceat(ids[order], at[:-1])
    wanted |= all_anchors
    windows = np.append(0, np.cumsum(lengths[order] - WIDTH + 1))
    turns = cuts(windows[at[:-1]] // WINDOWS_AT_ONCE)
    for first, last in zip(turns[:-1], turns[1:]):
        taken = order[at[first] : at[last]][np.repeat(wanted[first:last], np.diff(at[first : last + 1]))]
        if len(taken):
            taken.sort()
            yield ids[taken], places[taken], lengths[taken], take_spans(data, begins[taken], lengths[taken])


class Windows:
    """Every window of some passages, which stand end to end in ``data``, with equal ones grouped."""

    def __init__(self, ids: np.ndarray, places: np.ndarray, lengths: np.ndarray, data: np.ndarray):
        count = lengths - WIDTH + 1
        self.record = np.repeat(np.arange(len(ids)), count)
        inner = np.arange(len(self.record)) - np.repeat(np.cumsum(count) - count, count)
        self.begin = np.repeat(np.cumsum(lengths) - lengths, count) + inner
        self.place, self.owner = places[self.record] + inner, ids[self.record]
        self.key = span_hashes(data, self.begin, self.begin + WIDTH)
        self.order = order = np.argsort(self.key)
        view, at, same = np.lib.stride_tricks.sliding_window_view(data, WIDTH), self.begin[order], self.key[order][1:] == self.key[order][:-1]
        for i in range(0, len(same), 1 << 16):  # equal hashes count only if the bytes are equal
            pairs = np.flatnonzero(same[i : i + (1 << 16)]) + i
            same[pairs] = (view[at[pairs]] == view[at[pairs + 1]]).all(axis=1)
        self.first = np.append(np.flatnonzero(np.append(True, ~same)), len(order))
        self.seen = np.empty(len(order), bool)
        self.seen[order] = np.repeat(np.minimum.reduceat(self.owner[order], self.first[:-1]), np.diff(self.first)) < self.owner[order]

    def repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id, start and end of every span whose windows also occur under a smaller id."""
        hit = np.flatnonzero(self.seen)
        at = cuts(self.record[hit] + hit - np.arange(len(hit)))
        a, b = hit[at[:-1]], hit[at[1:] - 1]
        return self.owner[a], self.place[a].astype(np.int64), self.place[b].astype(np.int64) + WIDTH

    def earliest(self) -> np.ndarray:
        """The windows of each group that stand under its smallest id, in the order of their hashes."""
        return self.order[~self.seen[self.order]]


def _hash_at(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hash of the anchor at each place, spread anew: anchors are the smallest hashes around."""
    halves = np.lib.stride_tricks.sliding_window_view(data, ANCHOR)[places].view(np.uint64)
    return mix(_anchor_hash(halves[:, 0], halves[:, 1]) + _A)


def _anchors_of(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of a piece and, for each run of windows: id, place in its text, first byte, end byte, anchor."""
    for data, offsets, ids, base in _pieces(rows["text"].combine_chunks(), rows["id"].to_numpy()):
        first, last, anchor = anchored_runs(data, offsets)
        if len(first):
            text = np.searchsorted(offsets, first, side="right") - 1
            yield data, ids[text], first - offsets[text] + base, first, last + WIDTH, anchor


def _block_anchors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct anchor hashes of a block in order, whether several of its documents hold each, and in how many places."""
    found = [(_hash_at(data, anchor), owner) for data, owner, _, _, _, anchor in _anchors_of(rows)]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, np.int32)
    keys, owner = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(keys)
    keys, owner = keys[order], owner[order]
    n = np.diff(cuts(keys)).astype(np.int32)
    at = cuts(keys)[:-1]
    return keys[at], np.minimum.reduceat(owner, at) != np.maximum.reduceat(owner, at), n


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, kept, n_bytes, n_removed, n_spans, kept_sha256`` for every row.

    ``kept`` holds the bytes that remain, in order. They are binary, as a cut may split a character.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Texts without an id take part in no match, so they need no block.
    whole = F.coalesce("text", F.lit("")).cast("binary")
    without_id = texts.where("id is null").select(
        "id", whole.alias("kept"), F.length(whole).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2(whole, 256).alias("kept_sha256"),
    )
    texts = texts.where("id is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))

    def list_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        keys, several, n = _block_anchors(rows)
        sent = [(part, pack([steps, several[a:b], n[a:b]])) for part, a, b, steps in pack_keys(keys, blocks)] if len(keys) else []
        return pa.table({
            "part": pa.array([p for p, _ in sent], pa.int64()), "block": pa.array([key[0].as_py()] * len(sent), pa.int64()),
            "anchors": pa.array([a for _, a in sent], pa.binary()),
        })

    def find_shared(rows: pa.Table) -> pa.Table:
        """For every block, in the order in which it sent them: 1 for anchors that several documents hold, 2 if they are crowded."""
        sent = [unpack(row, [np.uint64, bool, np.int32]) for row in rows["anchors"].to_pylist()]
        keys = [np.cumsum(steps, dtype=np.uint64) for steps, _, _ in sent]
        every = sorted_distinct(np.concatenate(keys))
        places = [np.searchsorted(every, k) for k in keys]
        holders = np.bincount(np.concatenate(places), np.concatenate([1 + s for _, s, _ in sent]), len(every))
        crowded = np.bincount(np.concatenate(places), np.concatenate([n for _, _, n in sent]), len(every)) > CROWDED
        answers = np.where(holders > 1, 1 + crowded, 0).astype(np.uint8)
        return pa.table({"part": rows["part"], "block": rows["block"], "shared": pa.array([pack([answers[p]]) for p in places], pa.binary())})

    def send_passages(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        """Spans that the block can settle alone, and the passages that other blocks must see."""
        keys = _block_anchors(rows)[0]
        answer = unpack_all(answers.sort_by("part")["shared"].to_pylist(), [np.uint8])[0]
        keys, crowded = keys[answer > 0], np.append(answer[answer > 0] > 1, False)
        settled, split, parts, packed = [], [], [], []

        def send(h: np.ndarray, owner: np.ndarray, place: np.ndarray, size: np.ndarray, anchor: np.ndarray, data: np.ndarray, first: np.ndarray) -> None:
            """Deal passages by ``h``, which ascends."""
            for part, a, b, _ in pack_keys(h, blocks) if len(h) else ():
                parts.append(part)
                packed.append(pack([
                    owner[a:b], place[a:b].astype(np.int32), size[a:b].astype(np.uint8), anchor[a:b].astype(np.uint8),
                    take_spans(data, first[a:b], size[a:b]),
                ]))

        for data, owner, place, first, end, anchor in _anchors_of(rows):
            h = _hash_at(data, anchor)
            at = np.searchsorted(keys, h)
            used = np.flatnonzero(np.append(keys, np.uint64(0))[at] == h)
            i = used[crowded[at[used]]]
            if len(i):
                split.append((owner[i], place[i], end[i] - first[i], anchor[i] - first[i], take_spans(data, first[i], end[i] - first[i])))
            used = used[~crowded[at[used]]]
            h, owner, place, first, end, anchor = (x[used] for x in (h, owner, place, first, end, anchor))
            passage = span_hashes(data, first, end)
            order = np.lexsort((owner, passage))
            at = cuts(passage[order])
            smallest = np.empty(len(order), np.int64)
            smallest[order] = np.repeat(owner[order][at[:-1]], np.diff(at))
            again = owner > smallest
            settled.append((owner[again], place[again], place[again] + (end - first)[again]))
            sent = np.flatnonzero(~again)
            i = sent[np.argsort(h[sent])]
            send(h[i], owner[i], place[i], (end - first)[i], (anchor - first)[i], data, first[i])
        for ids, places, lengths, data in _by_anchor([np.concatenate(x) for x in zip(*split)], True) if split else ():
            windows = Windows(ids, places, lengths, data)
            settled.append(windows.repeats())
            i = windows.earliest()
            # Equal windows begin alike, so their first bytes serve as the anchor.
            send(windows.key[i], windows.owner[i], windows.place[i], np.full(len(i), WIDTH), np.zeros(len(i)), data, windows.begin[i])
        if settled:
            parts.append(key[0].as_py())
            packed.append(pack([np.concatenate(x) for x in zip(*settled)]))
        return pa.table({
            "part": pa.array(parts, pa.int64()), "block": pa.array([key[0].as_py()] * len(parts), pa.int64()),
            "settled": pa.array([bool(settled) and i == len(parts) - 1 for i in range(len(parts))], pa.bool_()), "packed": pa.array(packed, pa.binary()),
        })

    def compare(rows: pa.Table) -> pa.Table:
        """Spans to remove, one packed row for each block whose documents hold them."""
        done = rows.filter(rows["settled"]).select(["block", "packed"])
        rows = rows.filter(pc.invert(rows["settled"]))
        if not len(rows):
            return done
        sent = [unpack(row, _PACKED) for row in rows["packed"].to_pylist()]
        owners = [sorted_distinct(s[0]) for s in sent]
        found = [Windows(*some).repeats() for some in _by_anchor([np.concatenate(x) for x in zip(*sent)], False)]
        if not found:
            return done
        owner, start, end = (np.concatenate(x) for x in zip(*found))
        ids, home = np.concatenate(owners), np.repeat(rows["block"].to_numpy(), [len(o) for o in owners])
        order = np.argsort(ids)
        block = home[order][np.searchsorted(ids[order], owner)]
        order = np.argsort(block, kind="stable")
        at = cuts(block[order])
        packed = [pack([owner[i], start[i], end[i]]) for i in (order[a:b] for a, b in zip(at, at[1:]))]
        return pa.concat_tables([done, pa.table({"block": block[order[at[:-1]]], "packed": pa.array(packed, pa.binary())})])

    def cut(rows: pa.Table, spans: pa.Table) -> pa.Table:
        owner, start, end = unpack_all(spans["packed"].to_pylist(), [np.int64] * 3)
        order = np.argsort(owner, kind="stable")
        owner, start, end = owner[order], start[order], end[order]
        kept, n_bytes, n_spans = [], [], []
        for doc, text in zip(rows["id"].to_pylist(), rows["text"].cast(pa.large_binary())):
            data = text.as_py() or b""
            a, b = np.searchsorted(owner, [doc, doc + 1])
            starts, ends = merged(start[a:b], end[a:b])
            kept.append(b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])))
            n_bytes.append(len(data))
            n_spans.append(len(starts))
        n_bytes = np.array(n_bytes, np.int64)
        return pa.table({
            "id": rows["id"], "kept": pa.array(kept, pa.binary()), "n_bytes": n_bytes,
            "n_removed": n_bytes - np.array([len(k) for k in kept], np.int64), "n_spans": pa.array(n_spans, pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
        })

    listed = texts.groupBy("block").applyInArrow(list_anchors, "part long, block long, anchors binary")
    shared = listed.groupBy("part").applyInArrow(find_shared, "part long, block long, shared binary")
    passages = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        send_passages, "part long, block long, settled boolean, packed binary"
    )
    spans = passages.groupBy("part").applyInArrow(compare, "block long, packed binary")
    return texts.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    ).unionByName(without_id)
