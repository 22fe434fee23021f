"""Remove long byte strings that stand more than once in a corpus, found with suffix arrays.

Every window of ``WINDOW`` bytes is assigned to its anchor, the stretch of ``GRAM`` bytes in it with the smallest hash. Equal
windows have equal anchors, so only the surroundings of anchors that occur twice are looked at, and only with
others of the same anchor: shards are sets of anchors, and no shard has to be searched for all of another's windows.

A shard is read in blocks. A block's texts get a suffix array, by doubling the sorted length of those
suffixes that are still tied (Larsson and Sadakane), and common prefixes of neighbours (Kasai), which show the
equal windows. Anchors at the edge of a block may go on in another one, and very common ones are split over several
tasks; hashes of their windows are counted across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislewise.llm.shingles import mix, text_chunks
from aislewise.sources.raw import new_work_dir

#: Bytes of an anchor, a multiple of 8: about five words, so that common phrases alone seldom bring texts together.
GRAM = 32
#: An anchor with more occurrences is split into parts of about this many.
SPLIT_ROWS = 5000
TEXT = ["doc", "version"]
#: The smallest number that takes 1, 2, ... 8 bytes.
_BYTE_LIMITS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place of ``data`` as a big-endian number, so that numbers sort as texts do."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), ">u8", padded, 0, (1,)).astype(np.uint64)


def anchored_runs(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each run of a text's windows that share an anchor."""
    if len(data) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = _words(data)
    grams = np.zeros(len(data) - GRAM + 1, np.uint64)
    for k in range(0, GRAM, 8):
        grams = mix(words[k : k + len(grams)] ^ (grams + np.uint64(1)))
    bits = np.uint64(max(20, len(data).bit_length()))
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    span, width = 1, window - GRAM + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    anchor = (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return grams[anchor], first, np.diff(first, append=len(least))


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Places of ``data`` in order of the suffixes that start there."""
    n = len(data)
    words = _words(data)
    order = np.argsort(words)
    slot = np.arange(n)
    new = np.concatenate([[True], words[order[1:]] != words[order[:-1]]])
    rank = np.zeros(2 * n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, slot, 0)) + 1
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    length = 8
    while len(tied):
        # Only suffixes that are still tied are sorted again, by the rank of what follows their sorted part.
        place = order[tied]
        key = rank[place] * (n + 1) + rank[np.minimum(place + length, 2 * n)]
        again = np.argsort(key)
        place, key = place[again], key[again]
        order[tied] = place
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[place] = np.maximum.accumulate(np.where(new, tied, 0)) + 1
        tied = tied[~(new & np.append(new[1:], True))]
        length *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """For each place of ``order``, how many bytes (up to ``most``) it shares with the place before it.

    Going on by one byte in the text loses one byte of the common prefix at most. The walks from all ``starts`` to the next
    go side by side.
    """
    n = len(data)
    words = _words(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    at, end, common = starts.copy(), np.append(starts[1:], n), np.zeros(len(starts), np.int64)
    while len(at):
        other = before[at]
        common = np.where(other < 0, 0, np.maximum(common - 1, 0))
        more = np.flatnonzero((other >= 0) & (common < most))
        while len(more):
            a, b = at[more] + common[more], other[more] + common[more]
            inside = (a < n) & (b < n)
            more, a, b = more[inside], a[inside], b[inside]
            same = 8 - np.searchsorted(_BYTE_LIMITS, words[a] ^ words[b], "right")
            common[more] += np.minimum(same, n - np.maximum(a, b))
            more = more[(same == 8) & (common[more] < most)]
        common = np.minimum(common, most)
        shared[at] = common
        at, go = at + 1, at + 1 < end
        at, end, common = at[go], end[go], common[go]
    return shared[order]


def repeated_windows(texts: list[bytes], copies: np.ndarray, window: int) -> np.ndarray:
    """For the windows of all texts in turn, whether they stand twice or more, counting each text ``copies`` times."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    size = np.array([len(t) for t in texts])
    starts = np.cumsum(size) - size
    weight = np.repeat(copies, size)
    weight[np.arange(len(data)) > np.repeat(starts + size - window, size)] = 0
    order = suffix_array(data)
    new = common_prefixes(data, order, starts, window) < window
    new[0] = True
    group = np.cumsum(new) - 1
    often = np.zeros(len(data), bool)
    often[order] = (np.bincount(group, weight[order]) >= 2)[group]
    return often[weight > 0]


def _anchors(window: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, at in text_chunks(batch.column("text")):
                rows, parts = [], []
                for i in range(last - first):
                    parts.append(anchored_runs(data[at[i] : at[i + 1]], window))
                    rows.append(np.full(len(parts[-1][0]), first + i))
                row = pa.array(np.concatenate(rows))
                anchor, start, count = (np.concatenate(x) for x in zip(*parts, strict=True))
                columns = [*(batch.column(c).take(row) for c in TEXT), anchor.view(np.int64), start.astype(np.int32), count.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*TEXT, "anchor", "start", "count"])

    return of_batches


def _surroundings(window: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*TEXT, "anchor", "part", "split", "start", "bytes"]
        for batch in batches:
            for doc, version, text, runs in zip(*(batch.column(c) for c in (*TEXT, "text", "runs")), strict=True):
                # Repeated rows have the same runs.
                whole, runs = text.as_buffer().to_pybytes(), {r["start"]: r for r in runs.as_py()}.values()
                out = [(r["anchor"], r["part"], r["split"], r["start"], whole[r["start"] : r["start"] + r["count"] + window - 1]) for r in runs]
                ids = [pa.repeat(doc, len(out)), pa.repeat(version, len(out))]
                kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([*ids, *(pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True))], names)

    return of_batches


def _repeats(window: int):
    """Spans of the repeated windows of a block of surroundings sorted by anchor.

    Anchors that may also be in other blocks, at the edges of this one or split on purpose, add a row with a hash for each
    window of their distinct surroundings; ``open`` marks those that this block has only once.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            anchor, start = batch.column("anchor").to_numpy(), batch.column("start").to_numpy()
            elsewhere = (anchor == anchor[0]) | (anchor == anchor[-1]) | batch.column("split").to_numpy(zero_copy_only=False)
            distinct = batch.column("bytes").dictionary_encode()
            kind, texts = distinct.indices.to_numpy(), distinct.dictionary.to_pylist()
            _, member = np.unique(kind, return_index=True)
            often = repeated_windows(texts, np.bincount(kind), window)
            last = np.cumsum([len(t) - window + 1 for t in texts])
            spans, rows, begin, end, hashes, single = [], [], [], [], [], []
            for k, (a, b) in enumerate(zip(np.concatenate([[0], last[:-1]]), last, strict=True)):
                turn = np.flatnonzero(np.diff(often[a:b].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                spans.append([(p, q - 1 + window) for p, q in turn.tolist()])
                if elsewhere[i := member[k]]:
                    rows += [i] * (b - a)
                    begin += range(start[i], start[i] + b - a)
                    hashes += [xxhash.xxh3_128_digest(texts[k][p : p + window]) for p in range(b - a)]
                    single += (~often[a:b]).tolist()
            end = [p + window for p in begin]
            for i, k in enumerate(kind):
                for p, q in spans[k]:
                    rows.append(i)
                    begin.append(start[i] + p)
                    end.append(start[i] + q)
            settled = len(rows) - len(hashes)
            ids = [batch.column(c).take(pa.array(rows, pa.int64())) for c in TEXT]
            columns = [*ids, pa.array(begin, pa.int32()), pa.array(end, pa.int32())]
            columns += [pa.array(hashes + [None] * settled, pa.binary()), pa.array(single + [False] * settled)]
            yield pa.RecordBatch.from_arrays(columns, [*TEXT, "begin", "end", "hash", "open"])

    return of_batches


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_bytes, n_removed, n_spans = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            whole = text.as_buffer().to_pybytes() if text.is_valid else b""
            parts, at, count = [], 0, 0
            for span in sorted((s["begin"], s["end"]) for s in (spans.as_py() or [])):
                if span[0] > at or not count:
                    parts.append(whole[at : span[0]])
                    count += 1
                at = max(at, span[1])
            kept.append(b"".join([*parts, whole[at:]]))
            n_bytes.append(len(whole))
            n_removed.append(len(whole) - len(kept[-1]))
            n_spans.append(count)
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        del columns["text"], columns["spans"]
        new = {"kept": pa.array(kept, pa.binary()), "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans}
        yield pa.RecordBatch.from_pydict(columns | {k: pa.array(v) if isinstance(v, list) else v for k, v in new.items()})


def without_repeated_strings(documents: DataFrame, window: int = 200) -> DataFrame:
    """``documents`` with ``kept`` instead of ``text``: its UTF-8 bytes without those that repeat.

    A byte goes if a string of ``window`` bytes that covers it starts anywhere else too, in any row, its own included.
    ``n_bytes`` counts the text's bytes, ``n_removed`` and ``n_spans`` those removed and their unbroken runs. Null texts are
    empty. A character may be cut in two. Every row stays, with its other columns; own columns of the new names,
    and one named ``spans``, are replaced or dropped.
    """
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "substring-dedup")
    documents = documents.drop("kept", "n_bytes", "n_removed", "n_spans", "spans")
    ids = [F.coalesce("doc_id", F.lit(-1)).alias("doc"), F.xxhash64("text").alias("version")]
    texts = documents.select(*ids, "text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    runs = stored(texts.mapInArrow(_anchors(window), "doc long, version long, anchor long, start int, count int"), "anchors")
    shared = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / SPLIT_ROWS)
    part = F.pmod(F.xxhash64("doc", "start"), parts).cast("int").alias("part")
    run = F.struct("anchor", "start", "count", part, (parts > 1).alias("split"))
    runs = runs.join(shared, "anchor").groupBy(TEXT).agg(F.collect_list(run).alias("runs"))
    around = texts.join(runs, TEXT).mapInArrow(
        _surroundings(window), "doc long, version long, anchor long, part int, split boolean, start int, bytes binary"
    )
    found = stored(
        around.repartition("anchor", "part").sortWithinPartitions("anchor").mapInArrow(
            _repeats(window), "doc long, version long, begin int, end int, hash binary, open boolean"
        ),
        "repeats",
    )
    edge = found.where("hash is not null")
    often = edge.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    columns = [*TEXT, "begin", "end"]
    repeats = found.where("hash is null").select(columns).union(edge.where("open").join(often, "hash").select(columns))
    repeats = repeats.groupBy(TEXT).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    joined = documents.select(F.struct("*").alias("row"), *ids).join(repeats, TEXT, "left").select("row.*", "spans")
    kinds = {"kept": T.BinaryType(), "n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType()}
    rest = [f for f in documents.schema if f.name != "text"]
    return joined.mapInArrow(_cut, T.StructType([*rest, *(T.StructField(n, t) for n, t in kinds.items())]))
