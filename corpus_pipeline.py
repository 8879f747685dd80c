"""Turn raw documents into a training mix, stage by stage.

Each stage takes the documents that the one before it kept, applies one
operator to all of them and lets its decisions take effect. Between stages the
documents are written to the shared folder, so a lost executor costs at most
the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgescope.llm.common import read, stored
from surgescope.llm.contamination import find_contamination
from surgescope.llm.language import UNKNOWN, held_out, language_column, train_languages
from surgescope.llm.mixing import mix_sources
from surgescope.llm.repeats import remove_repeats
from surgescope.llm.simhash import near_duplicates
from surgescope.session import ship_package


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in some language; those without a letter go. A null lang becomes the language found, unless that is in doubt."""
    model = train_languages(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    ship_package(spark)
    judged = docs.select(F.struct("*").alias("row"), language_column(F.col("text"), model).alias("found"))
    sure = F.when(~F.col("found.ambiguous") & (F.col("found.lang_pred") != UNKNOWN), F.col("found.lang_pred"))
    new = {"lang": F.coalesce("row.lang", sure)}
    return judged.where("found.has_letter").select(*[new.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, null ids last.

    Rows that share that id are told apart by their content, so the same input
    keeps the same row; of rows equal in every column one stays.
    """
    # Written first, because the numbers must not change between the reads below.
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    groups = near_duplicates(rows.select("number", "row.text"), id_column="number").select("number", F.col("component_id").alias("group"))
    groups = stored(groups, "copy-groups")
    copies = groups.where("number <> group")
    copies = stored(copies.union(copies.select("group", "group").distinct()), "near-copies")
    rank = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", F.xxhash64(F.col("row").cast("string")), "number")
    first = rows.join(copies, "number").groupBy("group").agg(F.min(rank)["number"].alias("number"))
    rejected = stored(copies.join(first, "number", "left_anti").select("number"), "rejected-copies")
    return rows.join(rejected, "number", "left_anti").select("row.*")


def no_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that stand in earlier ones; texts without such passages stay as they are."""
    cut = remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    new = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.char_length("kept").cast("long")).otherwise(F.col("row.n_chars"))}
    return cut.select(*[new.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def no_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that benchmark items do not contaminate."""
    # Rows share a name only if they share id and text, and then the decision is the same for them.
    name = F.struct(F.xxhash64("doc_id", "text"), F.xxhash64(F.lit(1), "text", "doc_id"))
    found = find_contamination(docs.select(name.alias("name"), "text"), read(spark, data_dir, "benchmark"), id_column="name")
    rejected = stored(found.where("contaminated").select("name.*").toDF("a", "b").distinct(), "contaminated")
    same = (F.xxhash64(docs["doc_id"], docs["text"]) == rejected["a"]) & (F.xxhash64(F.lit(1), docs["text"], docs["doc_id"]) == rejected["b"])
    return docs.join(rejected, same, "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, with ``taken``, the words to take of each, repeats counted; it replaces a column of that name."""
    columns = [F.col("row")[name].alias(name) for name in docs.columns if name != "taken"]
    return mix_sources(docs, whole_rows=True).where("taken > 0").select(*columns, "taken")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("repeated passages", no_repeats),
    ("benchmarks", no_benchmarks),
    ("source mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents under ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
