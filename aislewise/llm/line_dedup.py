"""Drop lines that many documents repeat, keeping them in one document.

Line keys are hashed, range-partitioned and sorted by hash, then by document from the largest id down, then by
position. Partitions are read in that order in blocks: a key's first document keeps its lines and the others lose
theirs. A key at the edge of a block may go on in the next one or in another partition; such keys are settled by counts.
So one line found everywhere spreads over many tasks, and no task holds more than a block. Texts aren't moved
with their lines: the result is a compressed bitmap of the lines to keep for each document that loses some.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislewise.sources.raw import new_work_dir

SPACE = b" \t\n\x0b\f\r"
KEY = ["key_a", "key_b"]


def _text_id() -> list[Column]:
    """What tells texts apart: the id and, as ids may repeat, a hash of the text. No id ranks below all ids."""
    return [F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), F.xxhash64("text").alias("version")]


def _line_keys(least_chars: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, keys = [], [], []
            for row, text in enumerate(batch.column("text")):
                for place, line in enumerate((text.as_buffer().to_pybytes() if text.is_valid else b"").split(b"\n")):
                    # bytes.lower() changes A-Z only; a key has no more code points than bytes.
                    if len(line) >= least_chars and len(key := line.strip(SPACE).lower()) >= least_chars:
                        if key.isascii() or len(key.decode(errors="replace")) >= least_chars:
                            rows.append(row)
                            places.append(place)
                            keys.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            ids = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc", "version")]
            columns = [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *ids, pa.array(places, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [*KEY, "doc", "version", "place"])

    return of_batches


def _repeated(least_documents: int):
    """Of a block of sorted rows those to drop, and with ``edge`` set all rows of its first and last key."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b, doc = (batch.column(c).to_numpy() for c in (*KEY, "doc"))
            new_key = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            new_doc = new_key | np.concatenate([[True], doc[1:] != doc[:-1]])
            key = np.cumsum(new_key) - 1
            documents = np.bincount(key, new_doc)[key]
            edge = (key == 0) | (key == key[-1])
            drop = edge | ((documents >= least_documents) & (doc != doc[new_key][key]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edge)], [*batch.schema.names, "edge"]).filter(pa.array(drop))

    return of_batches


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for dropped in batch.column("dropped"):
            places = dropped.values.to_numpy()
            bits = np.ones(int(places.max()) // 8 * 8 + 8, bool)
            bits[places] = False
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(keep, pa.binary())], ["doc", "version", "keep"])


def keep_bitmaps(documents: DataFrame, least_chars: int = 40, least_documents: int = 5) -> DataFrame:
    """``doc``, ``version``, ``keep`` for each text that loses lines: a zlib-compressed bitmap, 1 for a line that stays.

    Lines after the bitmap's end stay. See ``without_repeated_lines`` for the rule.
    """
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "line-dedup")
    row = "key_a long, key_b long, doc long, version long, place int"
    documents.select(*_text_id(), "text").mapInArrow(_line_keys(least_chars), row).write.parquet(f"{work}/lines")
    order = [*KEY, F.desc("doc"), "place"]
    lines = spark.read.parquet(f"{work}/lines").repartitionByRange(*order).sortWithinPartitions(*order)
    lines.mapInArrow(_repeated(least_documents), f"{row}, edge boolean").write.parquet(f"{work}/repeated")
    repeated = spark.read.parquet(f"{work}/repeated")
    edge = repeated.where("edge")
    held = edge.groupBy(KEY).agg(F.countDistinct("doc").alias("documents"), F.max("doc").alias("last"))
    edge = edge.join(held.where(F.col("documents") >= least_documents), KEY).where("doc < last")
    text = ["doc", "version"]
    dropped = repeated.where("not edge").select(*text, "place").union(edge.select(*text, "place"))
    dropped = dropped.groupBy(text).agg(F.collect_set("place").alias("dropped"))
    return dropped.mapInArrow(_bitmaps, "doc long, version long, keep binary")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, keep in zip(batch.column("text"), batch.column("keep"), strict=True):
            whole = text.as_buffer().to_pybytes() if text.is_valid else b""
            n_lines.append(whole.count(b"\n") + 1)
            n_dropped.append(0)
            if keep.is_valid:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))
                lines = whole.split(b"\n")
                kept = [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]]
                n_dropped[-1] = len(lines) - len(kept)
                whole = b"\n".join(kept)
            texts.append(whole)
        columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {"text": pa.array(texts, pa.binary()).cast(pa.string())}
        del columns["keep"]
        yield pa.RecordBatch.from_pydict(columns | {"n_lines": pa.array(n_lines), "n_dropped": pa.array(n_dropped)})


def without_repeated_lines(documents: DataFrame, least_chars: int = 40, least_documents: int = 5) -> DataFrame:
    """``documents`` with ``text`` without repeated lines, ``n_lines`` (before) and ``n_dropped``.

    Lines end at \\n and are compared without outer spaces and \\t \\n \\v \\f \\r, and with A-Z lower-cased. Those of at least
    ``least_chars`` characters that stand in at least ``least_documents`` documents stay only in the one with the largest
    ``doc_id`` (with all their repeats there). A null text is one empty line and becomes empty. Rows with the same
    ``doc_id`` are one document, and so are all rows without one, which rank last. Every row stays, with its other
    columns; own columns named ``n_lines``, ``n_dropped`` or ``keep`` are replaced or dropped.
    """
    documents = documents.drop("n_lines", "n_dropped", "keep")
    row = documents.select(F.struct("*").alias("row"), *_text_id())
    joined = row.join(keep_bitmaps(documents, least_chars, least_documents), ["doc", "version"], "left")
    schema = T.StructType([*documents.schema, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return joined.select("row.*", F.col("keep")).mapInArrow(_cut, schema)
