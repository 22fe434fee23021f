"""Near-duplicate documents: banded MinHash candidates, odd-sketch estimates, exact links, connected groups.

Each document's distinct word shingles are reduced to ``BANDS * ROWS`` MinHash samples. Hashes of ``ROWS`` samples at a
time are the band keys that bring candidates together; all samples, folded into a parity bitmap (an odd sketch), give
a candidate pair's similarity from the population count of two bitmaps' XOR. The same count over bitmaps of the full
sets bounds how many shingles differ. What both leave is decided on the full shingle sets.

No bucket is expanded into all its pairs. Documents with equal sets share one node first. A bucket's nodes are
then compared with its most typical member, then with the most typical of those that this left outside the member's
group. Nodes still apart are compared with nodes of other groups in their buckets, as far as what each shares with the
bucket's typical member allows a link. A pair at the threshold is missed with a chance of about 4 in 10 million (28 bands of 4).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.shingles import mix, shingle_hashes, text_chunks
from aislewise.sources.raw import new_work_dir

BANDS, ROWS = 28, 4
SKETCH_WORDS = 8
#: An estimate this much below the threshold is over four standard errors of 112 samples away.
ESTIMATE_MARGIN = 0.2
#: Greater ids stand for documents without one.
LAST_ID = 2**62

_RNG = np.random.default_rng(811)
_FACTOR = _RNG.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _RNG.integers(0, 2**64, BANDS * ROWS, np.uint64)


def _sketches(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches (each a row of 64-bit words per text) of texts that all have shingles."""
    samples = np.stack([np.minimum.reduceat((hashes ^ s) * f, at[:-1]) for f, s in zip(_FACTOR, _SHIFT, strict=True)], 1)
    samples = mix(samples + np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
    keys = np.zeros((len(samples), BANDS), np.uint64)
    for r in range(ROWS):
        keys = mix(keys + samples[:, r::ROWS])
    bits = SKETCH_WORDS * 64
    cell = np.arange(len(samples))[:, None] * bits + (samples % np.uint64(bits)).astype(np.int64)
    parity = (np.bincount(cell.ravel(), minlength=len(samples) * bits) & 1).astype(np.uint8)
    return keys, np.packbits(parity).view(np.uint64).reshape(-1, SKETCH_WORDS)


def _signatures(width: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, at in text_chunks(batch.column("text")):
                hashes, at = shingle_hashes(data, at, width)
                sizes, sums = np.zeros(last - first, np.int64), np.zeros((2, last - first), np.uint64)
                parity = np.zeros((last - first, SKETCH_WORDS * 64), np.uint8)
                for i in np.flatnonzero(np.diff(at)):
                    own = np.sort(hashes[at[i] : at[i + 1]])
                    own = own[np.concatenate([[True], own[1:] != own[:-1]])]
                    sizes[i], sums[0, i], sums[1, i] = len(own), mix(own).sum(), mix(own + np.uint64(7)).sum()
                    parity[i] = np.bincount((own % np.uint64(SKETCH_WORDS * 64)).astype(np.int64), minlength=SKETCH_WORDS * 64) & 1
                full = np.flatnonzero(sizes)
                bands, odd = [None] * (last - first), [None] * (last - first)
                if len(full):
                    keys, sketch = _sketches(hashes, np.append(at[full], at[-1]))
                    for i, k, s in zip(full, keys.view(np.int64), sketch.view(np.int64), strict=True):
                        bands[i], odd[i] = k, s
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, last - first),
                        pa.array(sizes),
                        *(pa.array(s.view(np.int64)) for s in sums),
                        pa.array(bands, pa.list_(pa.int64())),
                        pa.array(odd, pa.list_(pa.int64())),
                        pa.array(list(np.packbits(parity, axis=1).view(np.int64)), pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "bands", "odd", "parity"],
                )

    return of_batches


def _compared(width: int):
    """Sizes of two texts' full shingle sets and of their intersection, with bitmaps of what only either of them has."""

    def shingle_set(text) -> np.ndarray:
        _, _, data, at = next(text_chunks(pa.array([text], text.type)))
        return np.unique(shingle_hashes(data, at, width)[0])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            rows, (extra, lacks) = [], np.zeros((2, len(batch), SKETCH_WORDS * 64), np.uint8)
            for i, (a_text, b_text) in enumerate(zip(batch.column("a_text"), batch.column("b_text"), strict=True)):
                # Pairs come sorted by their second text.
                if hub is None or not hub.equals(b_text):
                    hub, hub_set = b_text, shingle_set(b_text)
                own = shingle_set(a_text)
                common = np.isin(own, hub_set, assume_unique=True)
                for bitmap, alone in ((extra, own[~common]), (lacks, np.setdiff1d(hub_set, own, assume_unique=True))):
                    bitmap[i, (alone % np.uint64(SKETCH_WORDS * 64)).astype(np.int64)] = 1
                rows.append((len(own), len(hub_set), int(common.sum())))
            bits = [pa.array(list(np.packbits(b, axis=1).view(np.int64)), pa.list_(pa.int64())) for b in (extra, lacks)]
            sizes = np.array(rows, np.int64).reshape(-1, 3)
            columns = [*batch.select(["a", "b"]).columns, *map(pa.array, sizes.T), *bits]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "a_size", "b_size", "both", "extra", "lacks"])

    return of_batches


def _may_link(percent: int) -> Column:
    """Whether two nodes can be similar enough, given how each compares with the centre of their bucket.

    Of the centre, they share what neither lacks; ``both`` counts what a node shares with it. Of the rest, they share no more
    than bits that are set in both their bitmaps and shingles hidden behind others of the same bit; the same bounds how much they
    both lack. True where either was not compared.
    """
    own = lambda c: (F.col(f"a_{c}"), F.col(c))
    common = lambda c: _bits(f"a_{c}", c, Column.bitwiseAND) + F.least(*own(f"{c}_hidden"))
    (size_a, size_b), (both_a, both_b) = own("size"), own("both")
    most = F.least(both_a, both_b, both_a + both_b - F.col("centre_size") + common("lacks")) + common("extra")
    return F.coalesce(100 * most >= percent * (size_a + size_b - most), F.lit(True))


def _bits(one: str, other: str, combine) -> Column:
    """Set bits of two bitmaps combined word by word."""
    # As one long expression this would be too large a method for the JVM to compile.
    return F.aggregate(F.zip_with(one, other, lambda x, y: F.bit_count(combine(x, y))), F.lit(0), lambda n, x: n + x)


def _distance(one: str, other: str) -> Column:
    """Bits that differ between two odd sketches."""
    return _bits(one, other, Column.bitwiseXOR)


def _differ_little(percent: int) -> Column:
    """Whether two full sets can be similar enough by their parity bitmaps.

    Each shingle that only one of them has flips one bit, so no more bits than shingles differ. No pair that is similar is lost.
    """
    return _distance("a_parity", "parity") * (100 + percent) <= (F.col("a_n_shingles") + F.col("n_shingles")) * (100 - percent)


def _most_distance(similarity: float) -> int:
    """The expected distance of odd sketches of two sets with this similarity."""
    bits, toggles = SKETCH_WORDS * 64, 2 * (1 - similarity) * BANDS * ROWS
    return int(np.ceil(bits / 2 * (1 - (1 - 2 / bits) ** toggles)))


def connected_components(links: DataFrame, work: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of each end of the links ``a``-``b``.

    Each pass takes the smallest label among neighbours and then follows labels of labels, so that long chains
    halve. Every pass is stored in ``work``, which keeps plans short and survives lost executors.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct()
    both.write.parquet(f"{work}/both")
    both = spark.read.parquet(f"{work}/both")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    labels = labels.select("node", F.least("node", "least").alias("component"), F.lit(True).alias("changed"))
    for step in count():
        labels.write.parquet(f"{work}/{step}")
        labels = spark.read.parquet(f"{work}/{step}")
        if labels.where("changed").isEmpty():
            break
        near = both.join(labels, F.col("a") == F.col("node")).groupBy("b").agg(F.min("component").alias("near"))
        hop = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        labels = (
            labels.join(near, F.col("node") == F.col("b"))
            .join(hop, F.col("component") == F.col("via"))
            .select("node", F.least("near", "further", "component").alias("next"), "component")
            .select("node", F.col("next").alias("component"), (F.col("next") < F.col("component")).alias("changed"))
        )
    return labels.select("node", "component")


def _document_id() -> Column:
    """``doc_id``, or for rows without one a number above ``LAST_ID`` that depends on the text."""
    return F.coalesce("doc_id", F.lit(LAST_ID + 1) + F.pmod(F.xxhash64("text"), F.lit(LAST_ID - 2)))


def _groups(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` of each row."""
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "near-duplicates")
    docs = documents.select(_document_id().alias("id"), "text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    signatures = stored(
        docs.mapInArrow(
            _signatures(width),
            "id long, n_shingles long, set_a long, set_b long, bands array<long>, odd array<long>, parity array<long>",
        ),
        "signatures",
    )
    same = ["set_a", "set_b", "n_shingles"]
    nodes = signatures.where("n_shingles > 0").groupBy(same).agg(F.min("id").alias("node"))
    members = stored(signatures.join(nodes, same).select("id", "node").distinct(), "members")
    # A node's own id may stand for several texts; its sketches are those of the set that it was the least id of.
    nodes = stored(
        signatures.join(nodes.withColumnRenamed("node", "id"), [*same, "id"])
        .dropDuplicates([*same, "id"])
        .select(F.col("id").alias("node"), "bands", "odd", "parity", "n_shingles"),
        "nodes",
    )
    keyed = nodes.select("node", "odd", "parity", "n_shingles", F.explode("bands").alias("key"))
    crowded = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    crowds = stored(keyed.join(crowded, "key"), "crowds")
    # The most typical member of a bucket is the one whose buckets hold the most nodes.
    buckets = crowds.drop("crowd").join(crowds.groupBy("node").agg(F.sum("crowd").alias("rank")), "node")
    centres = (
        buckets.groupBy("key")
        .agg(F.max(F.struct("rank", -F.col("node"))).alias("top"))
        .select("key", (-F.col("top.col2")).alias("centre"))
    )
    centred = stored(buckets.join(centres, "key"), "centred")
    least = percent / 100 - ESTIMATE_MARGIN

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        a, b = (docs.select(F.col("id").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab")
        return stored(
            pairs.distinct().join(a, "a").join(b, "b").mapInArrow(
                _compared(width), "a long, b long, a_size long, b_size long, both long, extra array<long>, lacks array<long>"
            ),
            name,
        )

    linked = 100 * F.col("both") >= percent * (F.col("a_size") + F.col("b_size") - F.col("both"))
    centre = nodes.select(F.col("node").alias("centre"), F.col("odd").alias("centre_odd"))
    with_centre = compared(
        centred.dropDuplicates(["node", "centre"])
        .join(centre, "centre")
        .where(_distance("odd", "centre_odd") <= _most_distance(least))
        .select(F.col("node").alias("a"), F.col("centre").alias("b")),
        "with-centre",
    )
    # An id that repeats with several texts ties their nodes together, and its comparisons tell nothing about others.
    several = members.groupBy("id").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = with_centre.where(linked & (F.col("a") != F.col("b"))).select("a", "b")
    links = links.union(members.join(several, "id").where("node != b").select("node", "b")).distinct()
    sizes = {"size": "a_size", "centre_size": "b_size", "both": "both", "extra": "extra", "lacks": "lacks"}
    known = with_centre.groupBy(F.col("a").alias("node"), F.col("b").alias("centre")).agg(
        F.count(F.lit(1)).alias("n"), *(F.first(c).alias(name) for name, c in sizes.items())
    )
    alone = lambda bitmap: F.aggregate(bitmap, F.lit(0), lambda n, x: n + F.bit_count(x))
    hidden = {"extra_hidden": F.col("size") - F.col("both") - alone("extra"), "lacks_hidden": F.col("centre_size") - F.col("both") - alone("lacks")}
    known = known.where("n = 1").drop("n").withColumns(hidden)
    centred = stored(centred.join(known, ["node", "centre"], "left"), "known")
    facts = ["odd", "parity", "n_shingles", "rank", *sizes, *hidden]
    for step in ("second", "others"):
        groups = connected_components(links, f"{work}/groups-{step}")
        main = groups.select(F.col("node").alias("centre"), F.col("component").alias("main"))
        own, others = F.coalesce("component", "node").alias("component"), F.coalesce("main", "centre").alias("main")
        placed = centred.join(groups, "node", "left").join(main, "centre", "left").select("key", "node", *facts, own, others)
        placed = stored(placed, f"placed-{step}")
        apart = placed.where("component != main").select(
            "key", F.col("node").alias("a"), F.col("component").alias("a_component"), *(F.col(c).alias(f"a_{c}") for c in facts)
        )
        others = placed
        if step == "second":
            # What is not with a bucket's centre may be a group of its own, with a centre of its own.
            second = apart.groupBy("key").agg(F.max(F.struct("a_rank", -F.col("a"))).alias("top"))
            others = placed.join(second.select("key", (-F.col("top.col2")).alias("node")), ["key", "node"])
        near = (_distance("a_odd", "odd") <= _most_distance(least)) & _differ_little(percent)
        pairs = apart.join(others, "key").where((F.col("a_component") != F.col("component")) & near & _may_link(percent))
        links = links.union(compared(pairs.select("a", F.col("node").alias("b")), step).where(linked).select("a", "b"))
    groups = connected_components(links, f"{work}/groups")
    components = (
        members.join(groups, "node", "left").groupBy("id").agg(F.min(F.coalesce("component", "node")).alias("component"))
    )
    return (
        signatures.select("id", "n_shingles")
        .join(components, "id", "left")
        .select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
    )


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``: groups linked by near-equal shingle sets.

    Two documents are linked if ``100 * intersection >= percent * union`` of their distinct ``width``-word shingles; a
    text with fewer words is one shingle, and one without words (or null) is linked with nothing. ``component_id`` is
    the smallest id reachable over links, ``kept`` marks the document that has it. One row returns for each row of
    ``documents``. Rows that share an id are one document with the links of all its texts; rows without an id
    are told apart by their texts, rank after all others, and get a null ``component_id`` if nothing else is
    reachable. Other columns are ignored.
    """
    known = lambda c: F.when(F.col(c) <= LAST_ID, F.col(c))
    return _groups(documents, width, percent).select(
        known("id").alias("doc_id"),
        "n_shingles",
        known("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Of rows that share that id, the first by text hash stays; documents without words all stay.
    """
    first = _groups(documents, width, percent).where("id = component").select("id").distinct()
    row = documents.select(_document_id().alias("id"), F.xxhash64("text").alias("hash"), F.struct("*").alias("document"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("hash"))
    return row.join(first, "id", "left_semi").withColumn("place", place).where("place = 1").select("document.*")
