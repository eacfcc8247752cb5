"""How far the word use of one source lies from that of others in its language, and by which words.

A language keeps the terms that enough of its documents use. Each source gives each kept term a smoothed share
of its words, in billionths. Two sources differ by the sum of the differences of all shares.

A source uses so many terms that a row for each would cost more than the counting. So the terms are dealt by hash over
parts, and each chunk of texts sends one packed row of terms and counts to every part. A part adds them
up and keeps the terms in use, and once all totals are known it compares the sources over its own terms.

Defined results: null text, language and source count as empty strings; a source without terms takes part with
counts of zero; without kept terms all differences are 0; repeated rows count each time; an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.packing import cuts, pack, unpack
from keyline.llm.text_arrays import chunks, span_hashes, words
from keyline.session import materialize

#: A language keeps the terms that so many of its documents use.
LEAST_DOCUMENTS = 30
#: So many terms are named for each source.
TOP_TERMS = 50
SCALE = 1_000_000_000
SMOOTHING = 5
#: Bytes of text for each part of the terms, about.
PART_BYTES = 32 << 20
#: So many terms are compared at a time.
BLOCK_TERMS = 2048
_CHUNK_BYTES = 1 << 22
#: Letters of all terms, length of each, cells of each; group, occurrences and documents of each cell.
_COUNTED = [np.uint8, np.int32, np.int32, np.int32, np.int32, np.int32]
#: The same for kept terms, with a cell's source and occurrences.
_KEPT = [np.uint8, np.int32, np.int32, np.int32, np.int64]

#: Letters and all non-ASCII bytes, with A-Z lower-cased.
LETTERS = np.zeros(256, np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)

SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), used AS (
    SELECT doc, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM texts
), kept AS (SELECT lang, term FROM used GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), groups AS (SELECT DISTINCT lang, source FROM texts
), counted AS (SELECT lang, source, term, count(*) AS n FROM used JOIN kept USING (lang, term) GROUP BY ALL
), cells AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n
    FROM groups g JOIN kept k USING (lang) LEFT JOIN counted c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
), shares AS (
    SELECT *, 1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source)) AS p
    FROM cells
), whole AS (
    SELECT lang, term, 1 + (1000000000::HUGEINT * (sum(n) + 5)) // (sum(sum(n)) OVER (PARTITION BY lang) + 5 * count(*) OVER (PARTITION BY lang)) AS q
    FROM cells GROUP BY lang, term
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN (
        SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL
    ) d ON d.lang = a.lang AND d.source = a.source AND d.other = b.source
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q
), ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM found)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INT) AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""


def _terms(letters: np.ndarray, lengths: np.ndarray) -> pa.LargeStringArray:
    """Terms that stand end to end in ``letters``."""
    ends = np.append(0, np.cumsum(lengths, dtype=np.int64))
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(letters)))


def _letters(terms: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of ``terms`` end to end, and where each term begins, with the end of the last."""
    _, ends, data = terms.buffers()
    ends = np.frombuffer(ends, np.int64)[terms.offset : terms.offset + len(terms) + 1]
    letters = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return letters[ends[0] : ends[-1]], ends - ends[0]


def term_counts(docs: DataFrame, parts: int) -> DataFrame:
    """``part, langs, sources, counts``: the terms of each chunk of ``docs (lang, source, text)`` that belong to a part.

    ``counts`` packs, for each term and each group (language and source) of the chunk that uses it, its occurrences and
    the documents that have it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text"), _CHUNK_BYTES):
                found = words(chunk, LETTERS)
                if not len(found.starts):
                    continue
                used = _terms(found.lowered[found.lowered != 0], found.ends - found.starts).dictionary_encode()
                letters, ends = _letters(used.dictionary)
                part = ((span_hashes(letters, ends[:-1], ends[1:]) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                letters, ends = _letters(used.dictionary.take(pa.array(order)))

                rows = batch.slice(chunk.first_row, len(chunk.offsets) - 1)
                group = {}
                of_text = np.array([group.setdefault(x, len(group)) for x in zip(rows.column("lang").to_pylist(), rows.column("source").to_pylist())])
                text = np.repeat(np.arange(len(of_text)), np.diff(found.first))
                each, n = np.unique(text * len(order) + place[used.indices.to_numpy()], return_counts=True)
                cells, cell = np.unique(each % len(order) * len(group) + of_text[each // len(order)], return_inverse=True)
                n, having = np.bincount(cell, n).astype(np.int32), np.bincount(cell).astype(np.int32)
                of_term, of_group = cells // len(group), (cells % len(group)).astype(np.int32)
                width = np.bincount(of_term, minlength=len(order)).astype(np.int32)

                at = cuts(part[order])
                edges = np.searchsorted(of_term, at)
                lengths = np.diff(ends).astype(np.int32)
                packed = [
                    pack([letters[ends[a] : ends[b]], lengths[a:b], width[a:b], of_group[c:d], n[c:d], having[c:d]])
                    for a, b, c, d in zip(at, at[1:], edges, edges[1:])
                ]
                yield pa.RecordBatch.from_arrays([
                    pa.array(part[order][at[:-1]]), pa.array([[lang for lang, _ in group]] * len(packed), pa.list_(pa.string())),
                    pa.array([[source for _, source in group]] * len(packed), pa.list_(pa.string())), pa.array(packed, pa.binary()),
                ], ["part", "langs", "sources", "counts"])

    return docs.select("lang", "source", "text").mapInArrow(count, "part long, langs array<string>, sources array<string>, counts binary")


def kept_terms(counts: DataFrame, least_documents: int) -> DataFrame:
    """``lang, terms, sources, totals, counts``: the terms of each part that enough documents of a language have.

    ``terms`` is their number, and ``totals`` has how often each of ``sources`` uses them.
    """

    def keep(rows: pa.Table) -> pa.Table:
        sent = [unpack(row, _COUNTED) for row in rows["counts"].to_pylist()]
        listed = [list(zip(*x)) for x in zip(rows["langs"].to_pylist(), rows["sources"].to_pylist())]
        groups = sorted(set().union(*listed))
        number = {g: i for i, g in enumerate(groups)}
        langs = sorted({lang for lang, _ in groups})
        lang_of = np.searchsorted(np.array(langs, object), np.array([lang for lang, _ in groups], object))
        group = np.concatenate([np.array([number[g] for g in own])[s[3]] for own, s in zip(listed, sent)])
        letters, lengths, width, _, n, having = (np.concatenate(x) for x in zip(*sent))
        every = _terms(letters, lengths).dictionary_encode()
        cell = np.repeat(every.indices.to_numpy().astype(np.int64), width) * len(groups) + group

        order = np.argsort(cell)
        at = cuts(cell[order])[:-1]
        cell = cell[order[at]]
        n, having = (np.add.reduceat(x[order], at, dtype=np.int64) for x in (n, having))
        term, group = cell // len(groups), cell % len(groups)
        lang = lang_of[group]
        # Cells are in order of term, then language, then source.
        at = cuts(term * len(langs) + lang)
        enough = np.repeat(np.add.reduceat(having, at[:-1]) >= least_documents, np.diff(at))
        out = []
        for i in np.unique(lang[enough]).tolist():
            own = enough & (lang == i)
            at = cuts(term[own])
            letters, ends = _letters(every.dictionary.take(pa.array(term[own][at[:-1]])))
            used, source = np.unique(group[own], return_inverse=True)
            out.append({
                "lang": langs[i], "terms": len(at) - 1, "sources": [groups[g][1] for g in used],
                "totals": np.bincount(source, n[own]).astype(np.int64).tolist(),
                "counts": pack([letters, np.diff(ends).astype(np.int32), np.diff(at).astype(np.int32), source.astype(np.int32), n[own]]),
            })
        return pa.Table.from_pylist(out, pa.schema([
            ("lang", pa.string()), ("terms", pa.int64()), ("sources", pa.list_(pa.string())), ("totals", pa.list_(pa.int64())), ("counts", pa.binary()),
        ]))

    return counts.groupBy("part").applyInArrow(keep, "lang string, terms long, sources array<string>, totals array<long>, counts binary")


def _shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The smoothed share of each count in ``total`` words, over Python's integers so that no count is too large."""
    found, at = np.unique(counts, return_inverse=True)
    return np.array([1 + SCALE * (n + SMOOTHING) // (total + SMOOTHING * terms) for n in found.tolist()], np.int64)[at]


def _compare(row: dict, top_terms: int, block_terms: int) -> Iterator[pa.Table]:
    """``source, part, item, value`` over the kept terms of one row: each two sources, and the terms that a source uses most above its language."""
    everyone, totals, terms = row["everyone"], row["source_totals"], row["lang_terms"]
    differences = np.zeros((len(everyone), len(everyone)), np.int64)
    if row["counts"] is not None:
        letters, lengths, width, source, n = unpack(row["counts"], _KEPT)
        number = {s: i for i, s in enumerate(everyone)}
        source = np.array([number[s] for s in row["sources"]])[source]
        term = np.repeat(np.arange(len(width)), width)
        edges = np.append(0, np.cumsum(width))
        whole = _shares(np.add.reduceat(n, edges[:-1]), sum(totals), terms)
        for a in range(0, len(width), block_terms):
            b = min(a + block_terms, len(width))
            cells = slice(edges[a], edges[b])
            counts = np.zeros((len(everyone), b - a), np.int64)
            counts[source[cells], term[cells] - a] = n[cells]
            shares = np.stack([_shares(c, total, terms) for c, total in zip(counts, totals)])
            for i in range(1, len(everyone)):
                differences[i, :i] += np.abs(shares[:i] - shares[i]).sum(axis=1)
        named = _terms(letters, lengths)
        order = np.argsort(source, kind="stable")
        at = cuts(source[order])
        for own in (order[a:b] for a, b in zip(at, at[1:])):
            above = _shares(n[own], totals[source[own[0]]], terms) - whole[term[own]]
            least = max(1, np.partition(above, -top_terms)[-top_terms]) if len(above) > top_terms else 1
            best = above >= least
            found = pa.table({"item": named.take(pa.array(term[own][best])).cast(pa.string()), "value": above[best]})
            found = found.sort_by([("value", "descending"), ("item", "ascending")]).slice(0, top_terms)
            yield _found(row["lang"], [everyone[source[own[0]]]] * len(found), "term", found["item"], found["value"])
    i, j = np.tril_indices(len(everyone), -1)
    names = pa.array(everyone, pa.string())
    yield _found(row["lang"], names.take(pa.array(i)), "pair", names.take(pa.array(j)), differences[i, j])


def _found(lang: str, source: object, part: str, item: object, value: object) -> pa.Table:
    names = [pa.array([x] * len(source), pa.string()) for x in (lang, part)]
    source = pa.array(source, pa.string()) if isinstance(source, list) else source
    return pa.table({"lang": names[0], "source": source, "part": names[1], "item": item, "value": value})


def divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
    least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """``lang, source, part, item, value, rank``, ranked from 1 by falling value, then by item.

    Part ``pair`` has the difference to each other source of the language, part ``term`` the ``top_terms`` terms that
    the source uses most above its language's share.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    groups = materialize(texts.groupBy("lang", "source").agg(F.sum(F.octet_length("text")).alias("bytes")), "sources")
    parts = 1 + (groups.agg(F.sum("bytes")).first()[0] or 0) // PART_BYTES
    kept = materialize(kept_terms(term_counts(texts, parts), least_documents), "kept-terms")

    totals = kept.select("lang", F.explode(F.arrays_zip("sources", "totals")).alias("x")).groupBy("lang", F.col("x.sources").alias("source"))
    langs = (
        groups.join(totals.agg(F.sum("x.totals").alias("total")), ["lang", "source"], "left").fillna(0, ["total"])
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("all"))
        .join(kept.groupBy("lang").agg(F.sum("terms").alias("lang_terms")), "lang", "left").fillna(0, ["lang_terms"])
        .select("lang", F.col("all.source").alias("everyone"), F.col("all.total").alias("source_totals"), "lang_terms")
    )
    langs = materialize(langs, "languages")
    # The sources of a language without kept terms are compared too, over none.
    blocks = kept.select("lang", "sources", "counts").unionByName(langs.select("lang"), allowMissingColumns=True)
    block_terms = BLOCK_TERMS

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                for found in _compare(batch.slice(i, 1).to_pylist()[0], top_terms, block_terms):
                    yield from found.to_batches()

    found = materialize(blocks.join(langs, "lang").mapInArrow(compare, "lang string, source string, part string, item string, value long"), "differences")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = pairs.select("lang", both.alias("pair"), "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms))
