"""Short fingerprints of whole documents that stay alike when a text is edited.

A text's byte triplets are hashed and counted in ``BUCKETS`` cells. The fingerprint states for each cell in which quarter of
all cells its count lies (two bits), and the text's length on a logarithmic scale. Two fingerprints are compared cell by
cell: the less their quarters and lengths differ, the more alike are the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.sources.raw import new_work_dir

BUCKETS = 256
#: A triplet is made of the bytes this far behind its first one, so that it spans more than a syllable.
PLACES = (0, 2, 5)
#: Steps of the length code for each doubling of the length; each step of difference counts as much as one quarter.
LENGTH_STEPS = 4
#: Unrelated cells differ by 1.25 quarters on average.
UNRELATED = 1.25 * BUCKETS

_CELL = np.random.default_rng(1307).integers(0, BUCKETS, (len(PLACES), 256)).astype(np.uint8)


def fingerprint(text: bytes) -> str:
    """Hexadecimal digits: two for the length, then the quarters of all cells. Equal texts have equal fingerprints."""
    data = np.frombuffer(text, np.uint8)
    n = max(0, len(data) - PLACES[-1])
    cells = np.bitwise_xor.reduce([cell[data[p : p + n]] for cell, p in zip(_CELL, PLACES, strict=True)])
    counts = np.bincount(cells, minlength=BUCKETS)
    edges = np.arange(1, 4) * BUCKETS // 4
    quarters = (counts[:, None] > np.partition(counts, edges)[edges]).sum(1)
    packed = (quarters.reshape(-1, 4) << np.array([6, 4, 2, 0])).sum(1).astype(np.uint8)
    length = min(255, round(LENGTH_STEPS * float(np.log2(1 + len(data)))))
    return f"{length:02x}{packed.tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """From 0 (as different as unrelated texts, or more) to 1 (equal fingerprints)."""
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (one, other))
    quarters = [(x[1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).astype(np.int16) for x in (a, b)]
    difference = int(np.abs(quarters[0] - quarters[1]).sum()) + abs(int(a[0]) - int(b[0]))
    return max(0.0, 1 - difference / UNRELATED)


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """``documents`` with a column ``fingerprint`` (an own one is replaced) of the whole text; a null text is empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint((t or "").encode()) for t in batch.column("text").to_pylist()]
            yield batch.append_column("fingerprint", pa.array(marks, pa.string()))

    documents = documents.drop("fingerprint")
    return documents.mapInArrow(of_batches, documents.withColumn("fingerprint", F.lit("")).schema)


def edited(text: str, following: str) -> str:
    """``text`` whose second half gives way to as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_EDIT = "edited_sha256 string, edited_fingerprint string, near_edited double, near_next double"
_EDIT_NAMES = [c.split()[0] for c in _EDIT.split(",")]


def _compared(text: str, mark: str, following: str, next_mark: str) -> tuple[str, str, float, float]:
    new = edited(text, following).encode()
    new_mark = fingerprint(new)
    return hashlib.sha256(new).hexdigest(), new_mark, likeness(mark, new_mark), likeness(mark, next_mark)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted part with the row after it; the part's first and last row keep their texts."""
    part = TaskContext.get().partitionId()
    first, held = True, None

    def row(last: bool, *edit) -> dict:
        doc, text, mark, is_first = held
        ends = {"part": part, "is_first": is_first, "is_last": last, "text": text if is_first or last else None}
        return {"doc_id": doc, "n_chars": len(text), "fingerprint": mark} | ends | dict(zip(_EDIT_NAMES, edit or [None] * 4, strict=True))

    for batch in batches:
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            text = text or ""
            mark = fingerprint(text.encode())
            if held:
                rows.append(row(False, *_compared(held[1], held[2], text, mark)))
            held, first = (doc, text, mark, first), False
        yield pa.RecordBatch.from_pylist(rows, _ARROW)
    if held:
        yield pa.RecordBatch.from_pylist([row(True)], _ARROW)


_PARTS = f"doc_id long, n_chars long, fingerprint string, part int, is_first boolean, is_last boolean, text string, {_EDIT}"
_KINDS = {"long": pa.int64(), "string": pa.string(), "int": pa.int32(), "boolean": pa.bool_(), "double": pa.float64()}
_ARROW = pa.schema([(name, _KINDS[kind]) for name, kind in (c.split() for c in _PARTS.split(","))])


def _last_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        edits = [dict(zip(_EDIT_NAMES, _compared(r["text"], r["fingerprint"], r["next_text"], r["next_mark"]), strict=True)) for r in rows]
        kept = [{c: r[c] for c in ("doc_id", "n_chars", "fingerprint")} | e for r, e in zip(rows, edits, strict=True)]
        yield pa.RecordBatch.from_pylist(kept, pa.schema([f for f in _ARROW if f.name not in ("part", "is_first", "is_last", "text")]))


def fingerprint_drift(documents: DataFrame) -> DataFrame:
    """How alike each document's fingerprint is to that of its edited text and to that of the next document.

    The next document is the one with the next greater ``doc_id`` (after the last comes the first; rows without an id come
    before all others, rows with equal ids go by the hash of their text). One row returns for each row: ``doc_id``, ``n_chars``,
    ``fingerprint``, ``edited_sha256`` (of the edited text's UTF-8), ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    Null texts are empty; a single row is its own next one. Other columns are ignored.

    Texts are sorted by range and read in order, so that each meets the next one in its task; only the first and last row of
    each range are stored with their texts and paired afterwards.
    """
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "fingerprints")
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ranges = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.mapInArrow(_neighbours, _PARTS).write.parquet(work)
    rows = spark.read.parquet(work)
    # One number for each range.
    parts = sorted(r.part for r in rows.where("is_last").select("part").collect())
    turns = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1], strict=True)), "part int, next_part int")
    heads = rows.where("is_first").select(F.col("part").alias("next_part"), F.col("text").alias("next_text"), F.col("fingerprint").alias("next_mark"))
    found = ["doc_id", "n_chars", "fingerprint", *_EDIT_NAMES]
    ends = rows.where("is_last").select("part", "doc_id", "n_chars", "fingerprint", "text").join(turns, "part").join(heads, "next_part")
    return rows.where("not is_last").select(found).union(ends.mapInArrow(_last_rows, f"doc_id long, n_chars long, fingerprint string, {_EDIT}"))
