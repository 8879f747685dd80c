"""The corpus pipeline's stages on small odd tables. All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, taken string, planned long, row string, kept string"
STAGE = dict(STAGES)


def words(first: int, count: int) -> str:
    return " ".join(f"word{i}" for i in range(first, first + count))


TEXTS = {
    1: words(0, 60),
    2: words(0, 60),
    3: words(100, 40) + " " + words(10, 25),
    4: None,
    5: "",
    6: "12 34 !",
    7: words(500, 13) + " " + words(600, 20),
    8: words(1000, 3000),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i == 3 else "web", len(t or ""), "t", i, "r", "k") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, words(500, 13)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def kept(rows) -> set:
    return {r.doc_id for r in rows.collect()}


def test_each_stage_takes_out_only_what_it_names(spark, docs, folder):
    assert kept(STAGE["language"](spark, docs, folder)) == {1, 2, 3, 7, 8}
    assert kept(STAGE["near copies"](spark, docs, folder)) == {1, 3, 4, 6, 7, 8}
    assert kept(STAGE["benchmarks"](spark, docs, folder)) == set(TEXTS) - {7}
    texts = {r.doc_id: (r.text, r.n_chars) for r in STAGE["repeated passages"](spark, docs, folder).collect()}
    left = words(100, 40)
    assert texts == {i: (t, len(t or "")) for i, t in TEXTS.items()} | {2: ("", 0), 3: (left, len(left))}


def test_unlabelled_documents_stay(spark, docs, folder):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert kept(STAGE["language"](spark, unlabelled, folder)) == {1, 2, 3, 7, 8}


def test_missing_languages_are_filled_in(spark, folder):
    en, fr = "the thing that was with her this morning", "les choses que nous avons dans cette maison"
    rows = [(i, f"{en if i % 2 else fr} {i}", ("en" if i % 2 else "fr") if i < 40 else None) for i in range(44)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in STAGE["language"](spark, table, folder).collect()}
    assert found == {i: "en" if i % 2 else "fr" for i in range(44)}


def test_rows_with_null_or_shared_ids_get_their_own_decisions(spark, docs, folder):
    clean, copied, leaked = words(2000, 50), words(3000, 50), words(500, 13) + " " + words(4000, 20)

    def stage(name, rows):
        table = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
        return sorted(((r.doc_id, r.text) for r in STAGE[name](spark, table, folder).collect()), key=str)

    assert stage("language", [(None, "12 !"), (1, "12 !"), (1, clean)]) == [(1, clean)]
    assert stage("benchmarks", [(None, leaked), (None, clean), (1, leaked), (1, clean)]) == [(1, clean), (None, clean)]
    copies = [(None, copied), (2, copied), (2, copied), (3, copied), (3, clean), (None, words(5000, 50)), (None, words(5000, 50))]
    assert stage("near copies", copies) == [(2, copied), (3, clean), (None, words(5000, 50))]

    mix = [(1, words(0, 400), "en", "web"), (1, "short text", "en", "web"), (1, "", "en", "web"), (None, words(0, 9), "en", None)]
    table = spark.createDataFrame(mix, "doc_id long, text string, lang string, source string")
    taken = STAGE["source mix"](spark, table, folder).collect()
    assert taken and all(0 < r.taken <= 2 * len(r.text.split()) for r in taken)


def test_stages_keep_the_columns(spark, docs, folder):
    for name, stage in STAGES:
        found = stage(spark, docs, folder)
        assert sorted(found.columns) == sorted(docs.columns), name
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_whole_pipeline(spark, folder):
    rows = {r.doc_id: r for r in run(spark, folder).collect()}
    assert set(rows) <= {1, 3, 8} and 8 in rows
    assert all(0 < r.taken <= 2 * len(r.text.split()) for r in rows.values())
