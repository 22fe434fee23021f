"""Near duplicates, repeated lines and repeated strings against brute force on whole texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aislewise.llm.line_dedup import without_repeated_lines
from aislewise.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from aislewise.llm.substring_dedup import without_repeated_strings

from .corpus import LOWER, SPACE, corpus, nothing, prose, rows


def shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(docs: list[tuple], width: int) -> dict:
    sets = [(d[0], shingles(d[1], width)) for d in docs]
    least = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 80 * len(x | y) and least[a] < least[b]:
                    least[b], changed = least[a], True
    return least


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicate_groups(spark, width):
    docs = [r for r in rows() if r[0] is not None]
    got = near_duplicate_groups(corpus(spark).where("doc_id is not null"), width).collect()
    want = components(docs, width)
    assert len(got) == len(docs)
    assert {r.doc_id: r.component_id for r in got} == want
    assert Counter((r.doc_id, r.n_shingles) for r in got) == Counter((d[0], len(shingles(d[1], width))) for d in docs)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_group_without_a_common_centre_is_found(spark):
    """Each text has 6% of the words of the one before it changed, so only neighbours are similar."""
    words = [prose(500, 1).split()[0] + str(i) for i in range(200)]
    chain = []
    for step in range(12):
        words = [f"w{step}" + w if step * 4 <= i < step * 4 + 4 else w for i, w in enumerate(words)]
        chain.append((step, " ".join(words), None, None, None))
    got = near_duplicate_groups(spark.createDataFrame(chain, corpus(spark).schema), 4).collect()
    assert {r.doc_id: r.component_id for r in got} == components(chain, 4)


def test_one_document_of_each_group_stays(spark):
    docs = corpus(spark).withColumn("id", F.lit("own"))
    kept = without_near_duplicates(docs, 4)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    want = components([r for r in rows() if r[0] is not None], 4)
    assert sorted(i for i in ids if i is not None) == sorted(i for i, c in want.items() if i == c)
    # One of the two rows without an id copies document 8.
    assert ids.count(None) == 1


def test_repeated_lines(spark):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    rank = lambda doc: -1 if doc is None else doc
    held = defaultdict(set)
    for doc, text, *_ in rows():
        for line in (text or "").split("\n"):
            held[key(line)].add(rank(doc))
    want = Counter()
    for doc, text, *_ in rows():
        lines = (text or "").split("\n")
        stays = lambda k, doc=doc: len(k) < 40 or len(held[k]) < 5 or max(held[k]) == rank(doc)
        kept = [line for line in lines if stays(key(line))]
        want[doc, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = without_repeated_lines(corpus(spark).withColumn("keep", F.lit(1)))
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == want
    assert sum(k[3] * n for k, n in want.items()) >= 6


@pytest.mark.parametrize("block", [10_000, 7])
def test_repeated_strings(spark, block):
    """Small blocks settle most anchors by counts instead of by suffix array."""
    texts = [(r[0], (r[1] or "").encode()) for r in rows() if len(r[1] or "") < 10_000]
    often = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    want = Counter()
    for doc, t in texts:
        gone = {p for i in range(len(t) - 199) if often[t[i : i + 200]] > 1 for p in range(i, i + 200)}
        spans = sum(p - 1 not in gone for p in gone)
        want[doc, bytes(b for p, b in enumerate(t) if p not in gone), len(t), len(gone), spans] += 1
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    try:
        got = without_repeated_strings(corpus(spark).where("coalesce(length(text), 0) < 10000")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got) == want


def test_empty_tables(spark):
    for operator in (near_duplicate_groups, without_near_duplicates, without_repeated_lines, without_repeated_strings):
        assert operator(nothing(spark)).collect() == []
