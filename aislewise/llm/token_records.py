"""Token ids of documents as framed binary records, with a separate offset index for reading in any order.

A file is a run of records, each of them

    8 bytes   length of the payload, little-endian
    4 bytes   masked CRC-32 of those 8 bytes
    payload   document id (8 bytes), then the token ids in 2 or 4 bytes each, little-endian
    4 bytes   masked CRC-32 of the payload
    1 byte    \\n

A checksum is masked (rotated and shifted by a constant) so that a payload that itself holds records still
checks well. Files hold documents in order of their ids, also from one file to the next. The index has a row for each
record, with its file, offset and length, and the number of tokens before it.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

HEAD, FOOT = struct.calcsize("<QI"), struct.calcsize("<I")
NO_ID = -(2**63)
#: A worker forgets the tokens of words that it has seen beyond this many, so that this memory has a bound.
KNOWN_WORDS = 300_000
_PUNCTUATION = b".,!?;:|%$&*#"
_ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
#: Lower-case or accented letters, in UTF-8.
_LETTERS = re.compile(rb"(?:[a-z]+|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


class WordTokens(dict):
    """Token ids, as bytes, of what stands between two white spaces; the tokenizer is asked once for each word.

    For byte-level tokenizers that lower-case, drop white space and never join letters with punctuation.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.older: dict[bytes, bytes] = {}
        # The model knows a letter by the characters that stand for its bytes.
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = str.maketrans({c: spelled(c.lower())[0][0] for c in _ACCENTED})

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._tokens(word)
        if len(self) >= KNOWN_WORDS // 2:
            # Words in use come back from the older half, so only those not seen for long are forgotten.
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _tokens(self, word: bytes) -> bytes:
        if word[-1] in _PUNCTUATION:
            stem = word.rstrip(_PUNCTUATION)
            if stem[-1:].isalnum() or _LETTERS.fullmatch(stem[-2:]):
                return self[stem] + self[word[len(stem) :]]
        if _LETTERS.fullmatch(word):
            letters = word.decode()
            ids = [t.id for t in self.model.tokenize(letters if word.isascii() else letters.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{'H' if self.type == '<u2' else 'I'}", *ids)

    def encode(self, text: bytes) -> bytes:
        # Special tokens are written with <| and keep their case.
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


@lru_cache(1)
def _word_tokens(tokenizer: str) -> WordTokens:
    """A worker keeps what it has learned from one task to the next."""
    return WordTokens(tokenizer)


def _records(tokenizer: str, end: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(tokenizer)
        last = np.array([end], words.type).tobytes()
        # Parts of a batch, so that a worker doesn't hold the records of all its texts at once.
        for batch in (whole[at : at + 1000] for whole in batches for at in range(0, len(whole), 1000)):
            out = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text"), strict=True):
                ids = words.encode(text.as_buffer().to_pybytes()) if text.is_valid else b""
                payload = struct.pack("<q", NO_ID if doc is None else doc) + ids + last
                length = struct.pack("<Q", len(payload))
                out.append(length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload)))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    return of_batches


def payloads(content: memoryview) -> Iterator[tuple[int, memoryview]]:
    """Offset and payload of each record of a file, after checking both sums."""
    at = 0
    while at < len(content):
        length, check = struct.unpack_from("<QI", content, at)
        begin, end = at + HEAD, at + HEAD + length
        if (check, *struct.unpack_from("<I", content, end)) != (masked_crc(content[at : at + 8]), masked_crc(content[begin:end])):
            raise ValueError(f"damaged record at {at}")
        yield at, content[begin:end]
        at = end + FOOT + 1


def _index(width: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, before = [], 0
                for at, payload in payloads(memoryview(content.as_buffer())):
                    ids = np.frombuffer(payload[8:], f"<u{width}").astype("<u4")
                    doc = struct.unpack_from("<q", payload)[0]
                    rows.append((path, at, len(payload), None if doc == NO_ID else doc, before, len(ids), zlib.crc32(ids.tobytes())))
                    before += len(ids)
                names = ["file", "offset", "length", "doc_id", "before", "n_tokens", "ids_crc32"]
                kinds = [pa.string(), *[pa.int64()] * 6]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return of_batches


def write_token_records(
    documents: DataFrame, location: str, tokenizer: str, end: int, file_bytes: int = 32 << 20
) -> DataFrame:
    """Write ``documents`` to ``location``/records and their index to ``location``/index; return the index.

    ``tokenizer`` is the content of a tokenizer file, ``end`` the id that ends each document. The index is made by
    reading the files back: ``file``, ``offset``, ``length``, ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` (with the
    end id) and ``ids_crc32`` (of the ids in 4 bytes each). Null texts have no ids but the end. Documents without an id
    come first; those that share one are in order of a hash of their texts. Files hold about ``file_bytes`` of text.
    """
    spark = documents.sparkSession
    width = np.dtype(WordTokens(tokenizer).type).itemsize
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ["doc", "hash"]
    ordered = (
        documents.select(F.col("doc_id").alias("doc"), "text", F.xxhash64("text").alias("hash"))
        .repartitionByRange(size // file_bytes + 1, *order)
        .sortWithinPartitions(*order)
    )
    records = ordered.mapInArrow(_records(tokenizer, end), "record binary")
    # The text writer adds \n to the bytes of each value and leaves them as they are.
    records.select(F.col("record").cast("string")).write.option("compression", "none").text(f"{location}/records")
    found = read_files(spark, location).mapInArrow(
        _index(width),
        "file string, offset long, length long, doc_id long, before long, n_tokens long, ids_crc32 long",
    )
    found.write.parquet(f"{location}/found")
    found = spark.read.parquet(f"{location}/found")
    # One row for each file.
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    earlier = F.sum("tokens").over(Window.orderBy(file_number()).rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    (
        found.join(files, "file")
        .select("file", "offset", "length", "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
        .write.parquet(f"{location}/index")
    )
    return spark.read.parquet(f"{location}/index")


def file_number(file: str = "file") -> Column:
    """The place of a file among those of one write. As text, names are out of order from the 100,001st file on."""
    return F.regexp_extract(file, r"part-(\d+)[^/]*$", 1).cast("long")


def read_files(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{location}/records").where("length > 0").select("path", "content")


def read_tokens(spark: SparkSession, location: str, index: DataFrame, width: int = 2) -> DataFrame:
    """``doc_id`` and ``ids`` of the records that ``index`` (rows of the stored one, any selection) names."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, ids = [], []
            for content, places in zip(batch.column("content"), batch.column("places").to_pylist(), strict=True):
                view = memoryview(content.as_buffer())
                for place in places:
                    begin = place["offset"] + HEAD
                    payload = view[begin : begin + place["length"]]
                    docs.append(None if (doc := struct.unpack_from("<q", payload)[0]) == NO_ID else doc)
                    ids.append(np.frombuffer(payload[8:], f"<u{width}").astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    wanted = index.groupBy("file").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    files = read_files(spark, location)
    return files.join(wanted, files["path"] == wanted["file"]).select("content", "places").mapInArrow(of_batches, "doc_id long, ids array<int>")
