"""Sampling towards a target, whitening and fingerprints, against plain Python and numpy."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.llm.digests import fingerprint, fingerprint_drift, likeness, with_fingerprints
from aislewise.llm.singular import leading_directions
from aislewise.llm.target_sampling import importance_ranks, like_target
from aislewise.llm.whitening import whitened

from .corpus import LOWER, corpus, nothing, prose, rows


def runs(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    features = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in features]


def test_importance_ranks_equal_plain_python(spark):
    target = [(0, prose(3, 50)), (1, None), (2, "Ka lo mi"), (3, "x" * 70_000 + " ka")]
    docs = [(r[0], *runs(r[1])) for r in rows()]
    wanted = Counter(b for _, t in target for b in runs(t)[1])
    held = Counter(b for *_, f in docs for b in f)
    s, t = sum(held.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((held[b] + 1) * t)))
    noise = lambda d: int(hashlib.sha256(f"42:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
    able, want = [], Counter()
    for doc, n, features in docs:
        weight = sum(map(gain, features))
        row = (doc, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((noise(doc) + 0.5) / 2**32))))
        if n >= 20:
            able.append(row)
        else:
            want[*row, None] += 1
    able.sort(key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for place, row in enumerate(able, 1):
        want[*row, place if place <= 30 * len(able) // 100 else None] += 1
    documents = corpus(spark).withColumn("weight", F.lit("own"))
    items = spark.createDataFrame(target, "item_id long, text string")
    got = importance_ranks(documents, items, percent=30)
    assert Counter(tuple(r) for r in got.collect()) == want
    drawn = {r[0] for r in able[: 30 * len(able) // 100]} - {None}
    chosen = like_target(documents, items, percent=30)
    assert {r.doc_id for r in chosen.collect()} == drawn and chosen.columns == documents.columns


@pytest.mark.parametrize("n", [1, 2, 33])
def test_directions_of_any_matrix(n):
    rng = np.random.default_rng(n)
    left, right = (np.linalg.qr(rng.normal(size=(n, n)))[0] for _ in range(2))
    spectra = [rng.random(n) + 1, np.ones(n), np.zeros(n), np.round(rng.random(n) * 3), 10.0 ** -np.arange(n), np.arange(n) < 3]
    for spectrum in map(np.asarray, spectra):
        matrix = left * spectrum @ right
        values, vectors = leading_directions(matrix, 8)
        top = max(spectrum.max() ** 2, 1e-300)
        assert np.allclose(values / top, np.sort(spectrum**2)[::-1] / top, atol=1e-13)
        k = vectors.shape[1]
        assert k == min(8, (spectrum > 1e-12).sum()) and np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-13)
        assert np.allclose(matrix.T @ (matrix @ vectors) / top, vectors * values[:k] / top, atol=1e-13)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(700, 12)) * np.arange(1, 13) @ rng.normal(size=(12, 12))).tolist()
    odd = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [math.nan], [math.inf] * 12, [1e300] * 12, [1.0] * 5]
    table = [(i, v, "own") for i, v in enumerate([*vectors, *odd, vectors[0]])] + [(None, vectors[1], None)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, n string").repartition(5)
    got = sorted(whitened(df).collect(), key=lambda r: (r.vec_id is None, r.vec_id, r.component))
    x = np.floor(1024 * np.array([*vectors, vectors[0], vectors[1]])).astype(int) + 100_000
    n = len(x)
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    assert [r.deviation for r in got[::8]] == [sum(int(n * a - b) ** 2 for a, b in zip(row, x.sum(0), strict=True)) for row in x]
    value, vector = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ vector[:, :-9:-1] / np.sqrt(value[:-9:-1])
    scores = np.array([r.whitened for r in got]).reshape(-1, 8)
    assert np.allclose(scores, want * np.sign((scores * want).sum(0)), atol=1e-9)
    assert np.allclose([r.explained for r in got[:8]], value[:-9:-1] / value.sum(), rtol=1e-9)
    assert max(r.identity_error for r in got) < 1e-9


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0, float(i % 2)]) for i in range(6)], "vec_id long, embedding array<float>")
    assert [r.whitened ** 2 for r in whitened(same).collect()] == pytest.approx([1.0] * 6)
    assert whitened(same.where("vec_id = 1")).collect() == [] and whitened(same.where("vec_id < 0")).collect() == []


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_fingerprints_of_edited_and_next_texts(spark, partitions):
    rank = lambda r: (r[0] is not None, r[0] or 0)
    docs = sorted({r[:2] for r in rows() if r[0] not in (None, 6)}, key=rank)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions == "1")
    try:
        got = {r.doc_id: r for r in fingerprint_drift(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(docs)
    for (doc, text), (following, new) in zip(docs, docs[1:] + docs[:1], strict=True):
        r, text, new = got[doc], text or "", new or ""
        half = len(text) // 2
        changed = (text[: len(text) - half] + new[:half]).encode()
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(changed).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (fingerprint(text.encode()), fingerprint(changed))
        assert r.near_next == likeness(r.fingerprint, got[following].fingerprint)
        assert r.near_edited == likeness(r.fingerprint, r.edited_fingerprint)


def test_likeness_falls_with_edits(spark):
    words = prose(1, 400).split(" ")
    new = prose(2, 400).split(" ")
    marks = [fingerprint(" ".join(words[: 400 - k] + new[:k]).encode()) for k in (0, 4, 100, 200, 400)]
    near = [likeness(marks[0], m) for m in marks]
    assert near[0] == 1 and near == sorted(near, reverse=True) and near[1] > 0.9 and near[-1] < near[-2] - 0.1
    assert with_fingerprints(corpus(spark).withColumn("fingerprint", F.lit(1))).select("fingerprint").distinct().count() > 20


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for made in (importance_ranks(nothing(spark), items), whitened(vectors), fingerprint_drift(nothing(spark)), with_fingerprints(nothing(spark))):
        assert made.collect() == []
