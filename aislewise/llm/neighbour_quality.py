"""Score text quality by the labels of the nearest labelled texts in a latent semantic space.

A text is the weighted counts of its byte pairs, projected on the main directions in which labelled texts vary (latent
semantic analysis). Labelled vectors go to every task; each document's cosine with all of them is computed exactly, in
blocks, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.shingles import mix, text_chunks

CELLS, LATENT, NEIGHBOURS = 1024, 48, 15
#: Labelled texts of each class that the vectors are made of, so that they fit in every task.
LABELLED_PER_CLASS = 1500
_CELL = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(CELLS)).astype(np.int32)


def pair_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each run of texts a row of damped counts of their byte pairs, over ``CELLS`` hash cells."""
    for first, last, data, at in text_chunks(texts):
        pairs = data[:-1].astype(np.int32) << 8 | data[1:]
        text = np.repeat(np.arange(last - first, dtype=np.int64) * CELLS, np.diff(at))[: len(pairs)]
        inside = np.ones(len(pairs), bool)
        inside[at[1:-1][(at[1:-1] > 0) & (at[1:-1] <= len(pairs))] - 1] = False
        counts = np.bincount((text + _CELL[pairs])[inside], minlength=(last - first) * CELLS)
        yield np.sqrt(counts.reshape(-1, CELLS)).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


class NeighbourVote:
    """Labelled vectors and the projection that makes them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        weighted = _unit(counts * self.rarity)
        self.mean = weighted.mean(0) if len(counts) else np.zeros(CELLS, np.float32)
        spread = weighted - self.mean
        self.directions = np.linalg.eigh(spread.T @ spread)[1][:, -LATENT:].astype(np.float32)
        self.vectors, self.labels = _unit(spread @ self.directions), labels.astype(np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.float32), *map(self._block, pair_counts(texts))])

    def _block(self, counts: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(counts), 0.5, np.float32)
        out = []
        for part in np.array_split(counts, len(counts) // 512 + 1):
            cosine = _unit((_unit(part * self.rarity) - self.mean) @ self.directions) @ self.vectors.T
            near = np.argpartition(-cosine, min(NEIGHBOURS, cosine.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
            weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6)
            out.append((weight * self.labels[near]).sum(1) / weight.sum(1))
        return np.concatenate(out).clip(0, 1)


def fit_votes(documents: DataFrame, labels: DataFrame, label: str = "quality") -> NeighbourVote:
    """Fit on up to ``LABELLED_PER_CLASS`` texts of either label (0 or 1), picked by a hash of their id.

    A document labelled twice counts with its lower label; null labels, unknown ids and null texts are left out.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("label"))
    picked = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_PER_CLASS) for v in (0, 1)]
    # At most 2 * LABELLED_PER_CLASS rows of two numbers.
    texts = documents.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").where("text is not null")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for part in pair_counts(batch.column("text")) for r in part]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary()), batch.column("label")], ["doc_id", "counts", "label"])

    rows = texts.mapInArrow(counted, "doc_id long, counts binary, label int").dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda r: r.doc_id)
    counts = np.frombuffer(b"".join(bytes(r.counts) for r in rows), np.float32).reshape(-1, CELLS)
    return NeighbourVote(counts, np.array([r.label for r in rows]))


def with_scores(documents: DataFrame, votes: NeighbourVote) -> DataFrame:
    """``doc_id`` and ``score`` of each row: the share, by similarity, of label 1 among the text's nearest neighbours.

    Null texts count as empty, which is a text like others. Without labelled texts all score 0.5.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = votes.scores(batch.column("text")).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
