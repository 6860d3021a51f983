"""Removal of repeated runs of lines, with a suffix array built in Spark.

A document is a sequence of line ids. Prefix doubling ranks every position by
its next 1, 2, 4, ... lines: equal lines have equal ranks, and ranks follow
the order of the suffixes. Positions that share their first lines are one
interval of common prefixes. Each interval keeps its earliest position; what
the others share with it is a later copy and goes. Only lines that occur more
than once take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.session import cut_lineage

# A run of lines is removed as a later copy if it holds this many words.
MIN_WORDS = 50

_DOC = ["__k1", "__k2"]


def _repeated_lines(keyed: DataFrame, text: str, order: str) -> DataFrame:
    """Position, rank and words of each line that occurs more than once;
    ``run`` numbers the stretches of such lines within a document."""
    lines = keyed.select(*_DOC, F.col(order).alias("id"), F.posexplode(F.split(text, "\n")).alias("pos", "line")).select(
        *_DOC, "id", "pos", F.xxhash64("line").alias("rank"), F.xxhash64(F.lit(1), "line").alias("check"), F.regexp_count("line", F.lit(r"\S+")).alias("words")
    )
    counts = lines.groupBy("rank", "check").agg(F.count("*").alias("n")).where("n > 1").select("rank", "check")
    # Rows of documents that are in the table twice are one document.
    kept = lines.join(counts, ["rank", "check"], "left_semi").drop("check").repartition(*_DOC).dropDuplicates([*_DOC, "pos"])
    return cut_lineage(kept.withColumn("run", F.col("pos") - F.row_number().over(Window.partitionBy(*_DOC).orderBy("pos"))))


def _shortest_windows(lines: DataFrame, min_words: int) -> DataFrame:
    """For each line the shortest run with enough words that begins there and
    the shortest that ends there. Together they cover any longer run."""
    run = Window.partitionBy(*_DOC, "run")
    summed = lines.withColumn("upto", F.sum("words").over(run.orderBy("pos"))).select(*_DOC, "id", "run", "pos", (F.col("upto") - F.col("words")).alias("before"), "upto")

    def mark(side: str, target: bool, at: Column, place: Column) -> Column:
        return F.struct(F.lit(side).alias("side"), F.lit(target).alias("target"), at.alias("at"), place.alias("place"))

    before, upto, pos = F.col("before"), F.col("upto"), F.col("pos")
    marks = F.array(
        mark("begin", True, -upto, -pos), mark("begin", False, -before - min_words, -pos), mark("end", True, before, pos), mark("end", False, upto - min_words, pos)
    )
    # Sorted by summed words, the last target before a line is the other end.
    seen = Window.partitionBy(*_DOC, "run", "m.side").orderBy("m.at", F.desc("m.target"), "m.place").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        summed.select(*_DOC, "id", "run", "pos", F.explode(marks).alias("m"))
        .withColumn("other", F.last(F.when(F.col("m.target"), F.col("pos")), ignorenulls=True).over(seen))
        .where("NOT m.target AND other IS NOT NULL")
    )
    return found.select(*_DOC, "id", F.least("pos", "other").alias("first"), F.greatest("pos", "other").alias("last")).distinct()


def _double(ranks: DataFrame, size: int) -> DataFrame:
    """Ranks by the next ``2 * size`` lines from ranks by the next ``size``.

    Positions whose lines occur nowhere else drop out. The new rank is the
    place of the pair of old ranks in the order of all pairs."""
    after = F.lead("rank", size).over(Window.partitionBy(*_DOC, "run").orderBy("pos"))
    at = F.lead("pos", size).over(Window.partitionBy(*_DOC, "run").orderBy("pos"))
    pairs = ranks.withColumns({"next": after, "at": at}).where(F.col("at") == F.col("pos") + size).drop("at")
    order = pairs.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1").orderBy("rank", "next")
    placed = cut_lineage(order.select("rank", "next", F.monotonically_increasing_id().alias("place")))
    return cut_lineage(pairs.join(placed, ["rank", "next"]).select(*_DOC, "run", "pos", F.col("place").alias("rank")))


def later_copies(keyed: DataFrame, text: str, order: str, min_words: int) -> DataFrame:
    """For each document the runs of lines (``first`` to ``last``) that are
    copies of an earlier run."""
    lines = _repeated_lines(keyed, text, order)
    length = F.col("last") - F.col("first") + 1
    windows = cut_lineage(_shortest_windows(lines, min_words).withColumn("length", length))
    longest = windows.agg(F.max("length")).first()[0] or 0
    ranks, size, copies = lines.select(*_DOC, "run", "pos", "rank"), 1, None
    while size <= longest:
        # Runs of size to 2 * size - 1 lines are equal if their first and
        # their last ``size`` lines are.
        own = windows.where((F.col("length") >= size) & (F.col("length") < 2 * size))
        head = ranks.select(*_DOC, F.col("pos").alias("first"), F.col("rank").alias("head"))
        tail = ranks.select(*_DOC, (F.col("pos") + size - 1).alias("last"), F.col("rank").alias("tail"))
        interval = ["length", "head", "tail"]
        ranked = cut_lineage(own.join(head, [*_DOC, "first"]).join(tail, [*_DOC, "last"]))
        earliest = F.min(F.struct("id", *_DOC, "first", "last")).alias("e")
        kept = cut_lineage(ranked.groupBy(*interval).agg(F.count("*").alias("n"), earliest).where("n > 1").drop("n"))
        same = (F.col("e.__k1") == F.col("__k1")) & (F.col("e.__k2") == F.col("__k2"))
        # A copy that overlaps its original begins where that ends.
        begin = F.when(same, F.greatest("first", F.col("e.last") + 1)).otherwise(F.col("first"))
        found = ranked.join(kept, interval).where(~(same & (F.col("e.first") == F.col("first")))).select(*_DOC, begin.alias("first"), "last").where("first <= last")
        copies = found if copies is None else copies.unionByName(found)
        size *= 2
        if size <= longest:
            ranks = _double(ranks, size // 2)
    if copies is None:
        return windows.select(*_DOC, "first", "last").limit(0)
    # Join runs that overlap or touch.
    before = Window.partitionBy(*_DOC).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.when(F.col("first") <= F.max("last").over(before) + 1, 0).otherwise(1)
    number = F.sum("begins").over(Window.partitionBy(*_DOC).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0))
    return copies.withColumn("begins", begins).withColumn("number", number).groupBy(*_DOC, "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def remove_repeated_lines(documents: DataFrame, *, order: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, into: str = "removed_lines") -> DataFrame:
    """Every row of ``documents`` without its later copies of line runs.

    Of all equal runs of lines with ``min_words`` words or more, the one in
    the document with the smallest ``order`` (null first) stays, within a
    document the first; ``into`` lists the runs taken out (``first`` and
    ``last`` line, from 0; empty if none). A document made of copies only is
    left with an empty text. Null texts stay null. Rows with equal ``order``
    and text are one document and get the same result. A column of the input
    named like ``into`` is replaced; all others stay.
    """
    keyed = documents.withColumns({"__k1": F.xxhash64(order, text), "__k2": F.xxhash64(F.lit(1), text, order)})
    runs = later_copies(keyed, text, order, min_words).groupBy(*_DOC).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("__runs"))
    lines = F.filter(F.split(text, "\n"), lambda _, i: ~F.exists("__runs", lambda r: (r["first"] <= i) & (i <= r["last"])))
    nothing = F.array().cast("array<struct<first: int, last: int>>")
    return (
        keyed.join(runs, _DOC, "left")
        .withColumn(text, F.when(F.col("__runs").isNull(), F.col(text)).otherwise(F.array_join(lines, "\n")))
        .withColumn(into, F.coalesce("__runs", nothing))
        .drop(*_DOC, "__runs")
    )
