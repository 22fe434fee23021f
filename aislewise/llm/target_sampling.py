"""Choose the documents of a corpus that look most like a target collection (importance resampling).

A text's features are its runs of one to three words, counted in hash buckets. What a bucket is worth is the logarithm of how much
more often the target uses it than the corpus; a text's weight is the sum over its features. Gumbel noise turns the
highest weights into a draw without replacement.

Buckets are found by a dictionary automaton (Aho-Corasick). Each distinct word of a chunk of texts, bounded by delimiters,
carries its CRC-32 and length; one scan returns these for all words in order, and the checksums of longer runs are put together
from those of neighbouring words, so that no run of words is ever built or hashed. A dictionary holds the words of one chunk, which
bounds its size however many words the corpus has.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.ranking import global_position
from aislewise.llm.shingles import text_chunks
from aislewise.sources.raw import new_work_dir

#: A bucket's number takes two bytes.
BUCKETS = 10_000
CHUNK_BYTES = 1 << 20

#: Words are made of digits, letters and all characters beyond ASCII; other bytes become spaces.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _followed_by_zeros(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _zero_tables() -> list[np.ndarray]:
    """For 1, 2, 4, ... zero bytes, what each byte of a CRC-32 becomes once they follow the text."""
    state = np.arange(256, dtype=np.int64) << np.arange(0, 32, 8)[:, None]
    tables = [np.vectorize(lambda c: zlib.crc32(b"\0", int(c)) ^ zlib.crc32(b"\0"), otypes=[np.int64])(state)]
    while len(tables) < 31:
        tables.append(_followed_by_zeros(tables[-1], tables[-1]))
    return tables


_ZEROS = _zero_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together from two parts, from the parts' own and the second part's ``length`` in bytes."""
    crc = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        longer = np.flatnonzero(length >> k & 1)
        crc[longer] = _followed_by_zeros(crc[longer], _ZEROS[k])
    return crc ^ second


def word_payloads(spaced: bytes) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 and length of each word of a text that has only word bytes and spaces, and a space at either end."""
    dictionary = ahocorasick.Automaton()
    for word in set(spaced.split()):
        dictionary.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    if not len(dictionary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    dictionary.make_automaton()
    found = np.fromiter(map(itemgetter(1), dictionary.iter(spaced.decode("latin-1"))), np.int64)
    return found & 0xFFFFFFFF, found >> 32


def feature_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of ``texts``: the number of words of each text, and of each feature its text (in the chunk) and bucket."""
    for first, last, data, at in text_chunks(texts, CHUNK_BYTES):
        raw = data.tobytes()
        spaced = b" ".join([b"", *(raw[a:b] for a, b in zip(at[:-1], at[1:], strict=True)), b""]).translate(_WORD_BYTES)
        crc, length = word_payloads(spaced)
        letters = np.frombuffer(spaced, np.uint8) != 32
        ends = np.flatnonzero(letters[:-1] & ~letters[1:])
        # Each text is one space further on than in the chunk, for each text up to it.
        n_words = np.diff(np.searchsorted(ends, at + np.arange(1, last - first + 2)))
        text = np.repeat(np.arange(last - first), n_words)
        after_space = joined_crc(np.full(len(crc), zlib.crc32(b" ")), crc, length)
        runs, owners = [crc], [text]
        for more in (1, 2):
            longer = joined_crc(runs[-1][: len(crc) - more], after_space[more:], length[more:] + 1)
            runs.append(longer)
            owners.append(np.where(text[more:] == text[: len(text) - more], text[more:], -1))
        owner, bucket = np.concatenate(owners), np.concatenate(runs) % BUCKETS
        yield n_words, owner[owner >= 0], bucket[owner >= 0]


def feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of each text and its features' buckets, two bytes each; the text's own column goes."""
    for batch in batches:
        n_words, features = [], []
        for words, owner, bucket in feature_buckets(batch.column("text")):
            ordered = bucket[np.argsort(owner, kind="stable")].astype("<u2").tobytes()
            ends = 2 * np.cumsum(np.bincount(owner, minlength=len(words)))
            features += [ordered[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            n_words.append(words)
        counts = pa.array(np.concatenate(n_words) if n_words else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, pa.array(features, pa.binary())], ["doc_id", "n_words", "features"])


def _buckets_of(features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the bucket of each feature of a column of feature lists."""
    lists = features.to_pylist()
    return np.repeat(np.arange(len(lists)), [len(x) // 2 for x in lists]), np.frombuffer(b"".join(lists), "<u2")


def bucket_counts(listed: DataFrame) -> np.ndarray:
    """How often all rows of feature lists together use each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(_buckets_of(batch.column("features"))[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    # At most one row for each bucket.
    for bucket, n in listed.select("features").mapInArrow(counted, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often the target uses each bucket; each bucket counts once more than found."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def importance_ranks(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of each row of ``documents``; undrawn rows have no rank.

    Of the rows with at least ``least_words`` words, ``percent`` of 100 are drawn: those with the highest scores, smaller ids first
    among equals. A score is the text's weight plus noise that depends on ``seed`` and the id alone. Null texts have no words; a
    row without an id draws its noise like one with an empty id and comes after others of its score. Other columns are ignored.
    """
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "importance")
    lists = "doc_id long, n_words long, features binary"
    documents.select("doc_id", "text").mapInArrow(feature_lists, lists).write.parquet(f"{work}/features")
    listed = spark.read.parquet(f"{work}/features")
    wanted = target.select(F.lit(None).cast("long").alias("doc_id"), "text").mapInArrow(feature_lists, lists)
    gains = bucket_gains(bucket_counts(listed), bucket_counts(wanted))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, bucket = _buckets_of(batch.column("features"))
            weight = np.bincount(row, gains[bucket], len(batch)).astype(np.int64)
            columns = [*batch.select(["doc_id", "n_words"]).columns, pa.array(np.bincount(row, minlength=len(batch))), pa.array(weight)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    listed.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long").write.parquet(f"{work}/weights")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = (F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score")
    stored = spark.read.parquet(f"{work}/weights")
    scored = stored.select("doc_id", "n_features", "weight", score, (F.col("n_words") >= least_words).alias("may_be_drawn"))
    able = scored.where("may_be_drawn")
    drawn = percent * able.count() // 100
    placed = global_position(able, [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], out="place")
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = placed.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
    return ranked.union(scored.where("not may_be_drawn").select(*columns, F.lit(None).cast("long")))


def like_target(documents: DataFrame, target: DataFrame, percent: int = 5, **options) -> DataFrame:
    """The drawn rows of ``documents`` with all their columns; rows that share a drawn id all stay, rows without an id go."""
    drawn = importance_ranks(documents, target, percent, **options).where("rank is not null").select("doc_id")
    return documents.join(drawn, "doc_id", "left_semi").select(documents.columns)
