"""Find benchmark passages in documents by winnowing.

Of every window of words the smallest hash among its shorter word groups is its
fingerprint. Neighbouring windows mostly share one, so a text has few, and two
texts that share a window always share its fingerprint. Documents are matched
with the benchmark on fingerprints first; only windows behind a matching one
are then compared in full.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgescope.llm.common import stored

#: What separates words, which are runs of lower-case letters, digits and any character beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words in text whose A-Z are not lower-cased yet.
RAW_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words in the groups that fingerprints are taken from.
GROUP = 7


def plain_words(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case; none if it is null."""
    found = F.split(F.translate(text, ascii_uppercase, ascii_lowercase), BETWEEN_WORDS)
    return F.coalesce(F.array_remove(found, ""), F.array().cast("array<string>"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _spans(items: Column, length: int, use: Callable[[Column], Column]) -> Column:
    """``use`` of every ``length`` consecutive items."""
    last = F.size(items) - length
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: use(F.slice(items, i + 1, F.lit(length)))))


def _marks(words: Column, length: int) -> Column:
    """The fingerprint of every window of ``length`` words, in order."""
    group = min(GROUP, length)
    hashes = _spans(words, group, F.xxhash64)
    marks = hashes if length == group else once(hashes, lambda h: _spans(h, length - group + 1, F.array_min))
    return F.coalesce(marks, F.array().cast("array<bigint>"))


def _name(span: Column, length: int) -> Column:
    return F.struct(F.xxhash64(span).alias("a"), F.xxhash64(F.lit(length), span).alias("b"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, least_share: float = 0.05, id_column: str = "doc_id"
) -> DataFrame:
    """How much of every document also stands in a benchmark item.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window. Words of a document inside any occurrence of a window
    are hit. Returns one row for each row of ``docs``: the id, ``n_words``,
    ``n_hit``, ``items`` (sorted ids, as text, of the items with a window in
    the document) and ``contaminated`` (hit words make up ``least_share`` of
    all or more). Null texts have no words and are clean. Items without words
    are ignored; a null item id counts as the text ``null``. Items may repeat.
    Other columns are ignored.
    """
    items = stored(
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), plain_words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(window))),
        "benchmark-words",
    )
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    texts = docs.select(F.col(id_column).alias("id"), "text", F.xxhash64(F.col(id_column), F.col("text")).alias("row"))

    def marks(words: Column) -> Column:
        return F.array_distinct(F.concat(F.array().cast("array<bigint>"), *[_marks(words, n) for n in lengths]))

    def names(words: Column, length: int) -> Column:
        return _spans(words, length, lambda span: _name(span, length))

    known = [items.where(F.col("length") == n).select("item", F.explode(_marks(F.col("words"), n)).alias("mark")) for n in lengths]
    wanted = [items.where(F.col("length") == n).select("item", F.explode(names(F.col("words"), n)).alias("name")) for n in lengths]
    if not lengths:
        none = F.array().cast("array<string>")
        count = F.coalesce(F.regexp_count("text", F.lit(RAW_WORD)), F.lit(0)).cast("long")
        return texts.select(F.col("id").alias(id_column), count.alias("n_words"), F.lit(0).cast("long").alias("n_hit"), none.alias("items"), F.lit(False).alias("contaminated"))
    known_marks, windows = known[0], wanted[0]
    for more_marks, more_windows in zip(known[1:], wanted[1:], strict=True):
        known_marks, windows = known_marks.union(more_marks), windows.union(more_windows)
    known_marks = stored(known_marks.select("mark").distinct(), "benchmark-marks")
    windows = stored(windows.groupBy("name").agg(F.collect_set("item").alias("items")), "benchmark-windows")

    met = texts.select("row", F.explode(once(plain_words(F.col("text")), marks)).alias("mark")).join(known_marks, "mark", "left_semi")
    met = stored(met.groupBy("row").agg(F.collect_set("mark").alias("met")), "matching-marks")

    def behind(words: Column) -> Column:
        """Windows whose fingerprint is a matching one."""

        def at(length: int) -> Column:
            marks = F.transform(_marks(words, length), lambda mark, i: F.when(F.array_contains("met", mark), i))
            return F.transform(
                F.filter(marks, lambda i: i.isNotNull()),
                lambda i: F.struct(
                    i.cast("long").alias("start"),
                    (i + length).cast("long").alias("end"),
                    _name(F.slice(words, i + 1, F.lit(length)), length).alias("name"),
                ),
            )

        return F.concat(*[at(n) for n in lengths])

    counted = stored(
        texts.join(met, "row", "left").select(
            "id",
            "row",
            F.coalesce(F.regexp_count("text", F.lit(RAW_WORD)), F.lit(0)).cast("long").alias("n_words"),
            F.when(F.col("met").isNotNull(), once(plain_words(F.col("text")), behind)).alias("windows"),
        ),
        "document-windows",
    )
    hits = (
        counted.select("row", F.explode("windows").alias("w"))
        .select("row", "w.start", "w.end", "w.name")
        .join(windows, "name")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"), F.collect_set("items").alias("items"))
    )
    reach = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))
    covered = F.aggregate(
        "spans",
        reach,
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            (done["hit"] + F.greatest(s["end"] - F.greatest(done["end"], s["start"]), F.lit(0).cast("long"))).alias("hit"),
        ),
        lambda done: done["hit"],
    )
    found = hits.select("row", covered.alias("hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    return counted.join(found, "row", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= least_share * F.col("n_words"))).alias("contaminated"),
    )
