"""Find test items inside documents: size-partitioned MinHash containment search, then exact shingle containment.

A short item inside a long document has next to no Jaccard similarity with it, so items are put into classes by
size (a class holds those of more than half its size) and documents are cut for each class into overlapping
blocks of twice that size. An item that stands in a document lies within one block, of which it makes up a quarter or
more, so that some of ``SAMPLES`` MinHash samples agree: a copied item is missed with a chance of 1 in 100 million.
Candidates are then decided on all shingles of the item and of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislewise.llm.shingles import shingle_hashes, text_chunks
from aislewise.sources.raw import new_work_dir

SAMPLES = 64
#: Text of test items, in bytes, that one pass over the documents looks for; larger test sets take several passes.
ITEM_BYTES_PER_PASS = 16 << 20

_RNG = np.random.default_rng(4099)
_FACTOR = _RNG.integers(0, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _RNG.integers(0, 2**64, SAMPLES, np.uint64)


class ItemIndex:
    """MinHash samples of test items by size class, with their exact shingle sets."""

    def __init__(self, texts: list[str | None], width: int, percent: int):
        self.width, self.percent = width, percent
        self.sets = [np.unique(self._shingles(pa.array([t], pa.string()))[0]) for t in texts]
        sizes = np.array([len(s) for s in self.sets])
        self.classes = []
        for size in 2 ** np.arange(3, 64, dtype=np.uint64):
            below = sizes > 0 if size == 8 else sizes > size // 2
            if not (sizes > (size // 2 if size > 8 else 0)).any():
                break
            own = np.flatnonzero(below & (sizes <= size))
            samples = np.array([[((self.sets[i] ^ s) * f).min() for i in own] for f, s in zip(_FACTOR, _SHIFT, strict=True)])
            samples = samples.astype(np.uint64).reshape(SAMPLES, len(own))
            order = np.argsort(samples, axis=1)
            seen = np.zeros((SAMPLES, 1 << 16), bool)
            np.put_along_axis(seen, (samples >> np.uint64(48)).astype(np.int64), True, axis=1)
            self.classes.append((int(size), np.take_along_axis(samples, order, 1), own[order], seen))

    def _shingles(self, text: pa.Array):
        _, _, data, at = next(text_chunks(text))
        return shingle_hashes(data, at, self.width, short=False)

    def matches(self, hashes: np.ndarray, at: np.ndarray) -> dict[int, list[tuple[int, float]]]:
        """By text of a chunk, the items it contains and the share of each item's shingles that it has."""
        texts = np.flatnonzero(np.diff(at))
        if not len(texts) or not self.classes:
            return {}
        levels, before = [], None
        for size, *_ in self.classes:
            blocks = -(-np.diff(at)[texts] // size)
            of = np.repeat(texts, blocks)
            start = at[of] + size * (np.arange(len(of)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
            levels.append((of, start if before is None else np.searchsorted(before, start), of[1:] == of[:-1]))
            before = start
        found = set()
        for k in range(SAMPLES):
            least = (hashes ^ _SHIFT[k]) * _FACTOR[k]
            for (_, samples, items, seen), (of, start, joined) in zip(self.classes, levels, strict=True):
                least = np.minimum.reduceat(least, start)
                block = least.copy()
                block[:-1] = np.where(joined, np.minimum(least[:-1], least[1:]), least[:-1])
                maybe = np.flatnonzero(seen[k][(block >> np.uint64(48)).astype(np.int64)])
                low, high = (np.searchsorted(samples[k], block[maybe], side) for side in ("left", "right"))
                for i in np.flatnonzero(high > low):
                    found.update((int(of[maybe[i]]), int(item)) for item in items[k][low[i] : high[i]])
        out: dict[int, list[tuple[int, float]]] = {}
        for text, item in sorted(found):
            own = self.sets[item]
            inside = int(np.isin(own, hashes[at[text] : at[text + 1]]).sum())
            if 100 * inside >= self.percent * len(own):
                out.setdefault(text, []).append((item, inside / len(own)))
        return out

    def search(self, texts: pa.Array) -> list[list[tuple[int, float]]]:
        out: list[list[tuple[int, float]]] = [[] for _ in range(len(texts))]
        for first, _, data, at in text_chunks(texts):
            for text, items in self.matches(*shingle_hashes(data, at, self.width, short=False)).items():
                out[first + text] = items
        return out


def with_test_items(documents: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with ``test_items``: the items each text contains, as ``item_id`` and ``containment``.

    An item is contained if the text has at least ``percent`` percent of its distinct ``width``-word shingles. Items and
    texts of fewer than ``width`` words, and null ones, match nothing. Repeated items are each reported, those without
    an id with a null id. The rows and all columns of ``documents`` stay; an own column named ``test_items`` is replaced.
    """
    documents = documents.drop("test_items")
    items = items.select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // ITEM_BYTES_PER_PASS + 1
    kind = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("containment", T.DoubleType())]))
    work = new_work_dir(documents.sparkSession, "test-items") if passes > 1 else None
    out = documents.withColumn("test_items", F.array().cast(kind))
    for k in range(passes):
        # One pass's share of the items, about ITEM_BYTES_PER_PASS of text.
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        out = _searched(out, ItemIndex([r.text for r in own], width, percent), [r.item_id for r in own])
        if k + 1 < passes:
            # Stored, so that a worker holds the items of one pass at a time.
            out.write.parquet(f"{work}/{k}")
            out = documents.sparkSession.read.parquet(f"{work}/{k}")
    return out


def _searched(documents: DataFrame, index: ItemIndex, ids: list[int | None]) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("test_items")
            before = batch.column(at)
            found = index.search(batch.column("text"))
            if any(found):
                new = [[*(old or []), *({"item_id": ids[i], "containment": c} for i, c in own)] for old, own in zip(before.to_pylist(), found, strict=True)]
                columns = batch.columns
                columns[at] = pa.array(new, before.type)
                batch = pa.RecordBatch.from_arrays(columns, schema=batch.schema)
            yield batch

    return documents.mapInArrow(of_batches, documents.schema)
