"""Mix document sources to target weights.

Each source has a budget of words. Documents are ordered by a hash of their id,
and a source's budget is a threshold in that order: documents below it are
taken once more than those above. The thresholds come from histograms of words
by source and hash bucket; only the bucket that a threshold falls into is split
again, so no document list is ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgescope.llm.common import SPACED_WORD, stored

#: Right shifts that cut a 63-bit hash into nested buckets.
LEVELS = (51, 39, 27, 15, 3, 0)


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """The words to take of each source.

    ``sizes`` has one row (source, source_size) for each source. Sources in
    code-point order, null last, get ``weights`` in turn and share ``share``
    times all words. No target exceeds ``most`` times its source's size; the
    excess goes to the other sources by weight. Sources fill up in order of
    size by weight, so one running sum over the sources finds those that do.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    every = Window.partitionBy()
    ranked = sizes.select(
        "source",
        "source_size",
        F.get(cycle, place % len(weights)).alias("weight"),
        (most * F.col("source_size")).alias("cap"),
    ).select("*", (F.sum("source_size").over(every) * share).alias("budget"), F.sum("weight").over(every).alias("weights"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    below = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("cap").over(below), F.lit(0.0))
    level = ranked.withColumn("level", left / (F.col("weights") - F.coalesce(F.sum("weight").over(below), F.lit(0.0))))
    full = F.col("cap") <= F.col("level") * F.col("weight")
    # Past the first source that does not fill up the running level only falls, so the highest is the one that holds.
    shared = level.withColumn("shared", F.max(F.when(~full, F.col("level"))).over(every))
    return shared.select("source", "source_size", F.when(full, F.col("cap")).otherwise(F.col("shared") * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    id_column: str = "doc_id",
    whole_rows: bool = False,
) -> DataFrame:
    """How many words of every document the mix takes.

    Returns one row for each row of ``docs``: the id, ``size`` (words),
    ``source_size``, ``target`` (both of its source) and ``taken`` (words taken,
    repeats counted). A source's words are taken whole as often as they fit the
    target, and documents below the source's threshold once more. The document
    at the threshold gives only the words still missing, so a source is within
    one word of its target even if it has few documents.

    Null texts have no words, a null source is a source of its own, and other
    columns are ignored. Rows that share an id share a place in the order; at
    the threshold each gives the same part of its words. The same input always
    gives the same mix. An empty table gives an empty result.

    With ``whole_rows``, ``row`` (all columns of ``docs``, in a struct) takes
    the id's place, so rows with null or shared ids keep their own numbers.
    """
    given = docs.select(
        (F.struct("*") if whole_rows else F.col(id_column)).alias("id"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(SPACED_WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_column)).bitwiseAND(F.lit(2**63 - 1)).alias("place"),
    )
    # Whole rows are not written a second time, but read again at the end.
    rows = stored(given.drop("id") if whole_rows else given, "mix-sizes")
    goals = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = goals.withColumn("times", times)
    missing = F.floor(F.col("target") - F.col("times") * F.col("source_size"))
    goals = stored(goals.withColumn("missing", missing), "mix-targets").withColumnRenamed("source", "of")
    edges = thresholds(rows, goals.select("of", "missing"))
    more: Column = (
        F.when(F.col("place") < F.col("edge"), F.col("size"))
        .when(F.col("place") == F.col("edge"), F.floor(F.col("size") * F.col("part")))
        .otherwise(0)
    )
    goals = goals.join(edges, F.col("of").eqNullSafe(F.col("edge_of")), "left")
    return (given if whole_rows else rows).join(goals, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias("row" if whole_rows else id_column),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("times") + F.coalesce(more, F.lit(0))).cast("long").alias("taken"),
    )


def thresholds(rows: DataFrame, goals: DataFrame) -> DataFrame:
    """For each source, the hash where its missing words are reached, and the part of the words there to take."""
    rest, left = rows, goals
    found = None
    for shift in LEVELS:
        bucket = F.shiftright("place", shift)
        sums = rest.groupBy("source", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last")
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        cut = (
            sums.withColumn("upto", upto)
            .join(left, F.col("source").eqNullSafe(F.col("of")))
            .where("upto > missing AND upto - words <= missing")
            .select("of", "bucket", "first", "last", "words", (F.col("missing") - F.col("upto") + F.col("words")).alias("missing"))
        )
        cut = stored(cut, "mix-thresholds")
        done = cut.where("first = last").select(
            F.col("of").alias("edge_of"), F.col("first").alias("edge"), (F.col("missing") / F.col("words")).alias("part")
        )
        found = done if found is None else found.union(done)
        left = cut.where("first < last").select("of", "bucket", "missing")
        if left.isEmpty():
            break
        inside = F.col("source").eqNullSafe(F.col("of")) & (bucket == F.col("bucket"))
        rest = rest.join(left, inside).select("source", "size", "place")
        left = left.drop("bucket")
    return found
