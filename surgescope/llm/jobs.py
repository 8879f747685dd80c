"""The corpus operators applied to whole stored tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgescope.llm.common import read
from surgescope.llm.contamination import find_contamination
from surgescope.llm.fingerprints import compare_fingerprints
from surgescope.llm.html import extract_pages
from surgescope.llm.language import held_out, predict_languages, train_languages
from surgescope.llm.licenses import scan_licenses
from surgescope.llm.mixing import mix_sources
from surgescope.llm.repeats import remove_repeats
from surgescope.llm.simhash import near_duplicates
from surgescope.llm.toxicity import score_toxicity, train_toxicity
from surgescope.llm.urls import judge_urls
from surgescope.llm.warc import read_archive, write_archive
from surgescope.session import run_dir


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    return mix_sources(read(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    texts = remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return texts.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model learned from the documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = train_languages(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that stand in every document, and whether they contaminate it."""
    found = find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = scan_licenses(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every page is allowed or blocked, and by which rule."""
    return judge_urls(read(spark, data_dir, "pages"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_pages(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how near it is to an edited text and to the next document."""
    return compare_fingerprints(read(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared folder and list the records read back."""
    folder = run_dir(spark, "archive")
    write_archive(read(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, by a model learned from the labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = train_toxicity(docs.where(~held_out()), read(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
