"""Mix sources to target weights by pivotal dependent rounding.

A source's target divided by its size is the number of copies that each of its documents should have; the whole part
is certain, the fraction is a probability. Two documents of a source at a time play for their fractions: words pass
from one to the other, in a direction drawn so that each keeps its expected share, until one of them is taken or
left for good. Their sum stays as it was, so a source misses its target by little. Documents
play in groups of ``GROUP``, longest first, and what remains of each group meets in the next level of a tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.sources.raw import new_work_dir

GROUP = 128


def source_targets(sizes: DataFrame, weights: Sequence[int], most_copies: int) -> DataFrame:
    """``source``, ``source_size``, ``target`` from ``source``, ``size``; one row per source.

    Sources in order of their names, null last, take the weights in turn and share the whole size by them. A target stops
    at ``most_copies`` times its source's size, and the others share the excess by weight.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), place % len(weights))
    full = total.withColumn("weight", weight).withColumn("full", most_copies * F.col("source_size"))
    # Sources fill up in order of size per weight; the level is that of the first one that does not.
    order = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("full").over(before), F.lit(0))
    level = full.withColumn("level", left / F.sum("weight").over(after)).withColumn("place", F.row_number().over(order))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("full"), F.struct("place", "level"))
    target = F.least(F.col("full").cast("double"), F.min(fits).over(Window.partitionBy())["level"] * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"), "n")


def _play(seed: int, settled: str):
    """One step of a group's fold: the document carried so far meets the next one."""

    def step(state: Column, other: Column) -> Column:
        own = state["carry"]
        draw = F.pmod(F.xxhash64(F.lit(seed), own["row"], other["row"]), F.lit(2**53)) / F.lit(float(2**53))
        rise = F.least((1 - own["p"]) * own["size"], other["p"] * other["size"])
        fall = F.least(own["p"] * own["size"], (1 - other["p"]) * other["size"])
        rises = draw * (rise + fall) < fall
        own_settles = F.when(rises, rise == (1 - own["p"]) * own["size"]).otherwise(fall == own["p"] * own["size"])

        def after(settles: Column, taken: int, stays: Column, p: Column) -> Column:
            done = F.array(F.struct(settles["row"].alias("row"), F.lit(taken).alias("extra"))).cast(settled)
            carry = F.struct(stays["size"].alias("size"), stays["row"].alias("row"), p.alias("p"))
            return F.struct(carry.alias("carry"), F.concat(state["done"], done).alias("done"))

        return (
            F.when(own.isNull(), F.struct(other.alias("carry"), state["done"].alias("done")))
            .when(rises & own_settles, after(own, 1, other, other["p"] - rise / other["size"]))
            .when(rises, after(other, 0, own, own["p"] + rise / own["size"]))
            .when(own_settles, after(own, 0, other, other["p"] + fall / other["size"]))
            .otherwise(after(other, 1, own, own["p"] - fall / own["size"]))
        )

    return step


def _made_up(end: Column, settled: str) -> Column:
    """The last group's documents, settled. The one left over is taken if that is nearer than leaving it.

    Others of the group change sides where that brings the sum nearer to what it should be.
    """
    taken = (end["carry"]["p"] >= 0.5).cast("int")
    last = F.array(F.struct(end["carry"]["row"].alias("row"), taken.alias("extra"))).cast(settled)

    def step(state: Column, x: Column) -> Column:
        change = (1 - 2 * x["extra"]) * (x["row"]["size"] * x["row"]["times"]).cast("double")
        nearer = F.abs(state["over"] + change) < F.abs(state["over"])
        over = F.when(nearer, state["over"] + change).otherwise(state["over"])
        extra = F.when(nearer, 1 - x["extra"]).otherwise(x["extra"])
        done = F.array(F.struct(x["row"].alias("row"), extra.alias("extra"))).cast(settled)
        return F.struct(over.alias("over"), F.concat(state["done"], done).alias("done"))

    over = (taken - end["carry"]["p"]) * end["carry"]["size"]
    start = F.struct(over.alias("over"), last.alias("done"))
    return F.aggregate(end["done"], start, step)["done"]


def with_copies(
    sized: DataFrame, weights: Sequence[int] = (5, 2, 1), most_copies: int = 3, seed: int = 17
) -> DataFrame:
    """``sized`` (``source``, ``size``, more) with ``source_size``, ``target`` and ``copies`` of each row to take.

    Copies are 0 to ``most_copies``. The choice depends only on the rows and the seed. Identical rows get the same number
    of copies; rows of size 0 or null weigh nothing and get the whole part of their source's ratio. A null source is a
    source of its own. Own columns of the new names are replaced.
    """
    spark, work = sized.sparkSession, new_work_dir(sized.sparkSession, "mixing")
    # Own columns go by their place until the end, so that their names can't clash with those in between.
    made = ("source_size", "target", "copies")
    names = {c: c if c in ("source", "size") else f"own_{i}" for i, c in enumerate(sized.columns) if c not in made}
    sized, columns = sized.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())), list(names.values())
    sized.withColumn("size", F.coalesce("size", F.lit(0)).cast("long")).write.parquet(f"{work}/sized")
    sized = spark.read.parquet(f"{work}/sized")
    targets = source_targets(sized, weights, most_copies)
    targets.write.parquet(f"{work}/targets")
    targets = spark.read.parquet(f"{work}/targets")
    own = targets.select(F.col("source").alias("of"), "source_size", "target", "n")
    ratio = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    rows = (
        sized.groupBy(columns)
        .agg(F.count(F.lit(1)).alias("times"))
        .join(own, F.col("source").eqNullSafe(F.col("of")))
        .select(
            F.struct(*columns, "source_size", "target", "times", F.floor(ratio).cast("int").alias("whole")).alias("row"),
            (F.col("size") * F.col("times")).cast("double").alias("size"),
            (ratio - F.floor(ratio)).alias("p"),
            (F.pmod(F.xxhash64(F.lit(seed), *columns), F.floor(F.col("n") / GROUP) + 1)).alias("group"),
        )
    )
    rows.write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    plays = (F.col("p") > 0) & (F.col("size") > 0)
    parts = [rows.where(~plays).select("row", F.lit(0).alias("extra"))]
    playing, level = rows.where(plays), 0
    kind = rows.schema["row"].dataType.simpleString()
    settled, carried = f"array<struct<row:{kind},extra:int>>", f"struct<size:double,row:{kind},p:double>"
    start = F.struct(F.lit(None).cast(carried).alias("carry"), F.array().cast(settled).alias("done"))
    groups = (targets.agg(F.max("n")).first()[0] or 0) // GROUP + 1
    while True:
        players = F.sort_array(F.collect_list(F.struct("size", "row", "p")), asc=False)
        folded = playing.groupBy(F.col("row.source").alias("source"), "group").agg(players.alias("players"))
        folded = folded.select("group", F.aggregate("players", start, _play(seed + level, settled)).alias("end"))
        folded.write.parquet(f"{work}/level-{level}")
        folded = spark.read.parquet(f"{work}/level-{level}")
        done = _made_up(F.col("end"), settled) if groups == 1 else F.col("end.done")
        parts.append(folded.select(F.explode(done).alias("d")).select("d.row", "d.extra"))
        if groups == 1:
            break
        playing = folded.select("end.carry.*", F.floor(F.col("group") / GROUP).alias("group"))
        groups, level = (groups - 1) // GROUP + 1, level + 1
    return (
        reduce(DataFrame.union, parts)
        .select("row.*", (F.col("row.whole") + F.col("extra")).alias("copies"))
        .withColumn("times", F.explode(F.sequence(F.lit(1), F.col("times"))))
        .select(*(F.col(n).alias(c) for c, n in names.items()), *made)
    )


def word_count(text: str = "text") -> Column:
    """Runs of characters other than space and \\t \\n \\v \\f \\r; 0 for null."""
    words = F.split(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[ \x09-\x0D]+")
    return F.when(F.get(words, F.lit(0)) == "", 0).otherwise(F.size(words)).cast("long")


def mixed_documents(documents: DataFrame, **mix) -> DataFrame:
    """``documents`` with each row repeated as often as its source's target asks for (see ``with_copies``)."""
    key = F.xxhash64(*documents.columns)
    sized = documents.select("source", word_count().alias("size"), key.alias("key"))
    chosen = with_copies(sized, **mix).where("copies > 0").select("key", "copies").dropDuplicates(["key"])
    row = documents.select(F.struct("*").alias("document"), key.alias("key"))
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return row.join(chosen, "key").select("document", times.alias("time")).select("document.*")
