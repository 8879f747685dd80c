"""What must hold of the corpus operators on unusual or growing input. All texts and pages are made up for the tests."""

import hashlib
import re
import time

import numpy as np
import pytest
from surgescope.llm import jobs
from surgescope.llm.html import main_text, sections
from surgescope.llm.language import codewords, decode, identify, train_languages
from surgescope.llm.licenses import PHRASES
from surgescope.llm.repeats import remove_repeats
from surgescope.llm.urls import judge_urls
from surgescope.llm.warc import fetch_records, read_archive, write_archive

LONG = "A long text goes on and on about its topic for quite a while. " * 5


@pytest.mark.parametrize("count", range(2, 61))
def test_every_bit_separates_languages(count):
    codes = codewords(count)
    assert (np.abs(codes.sum(axis=0, dtype=int)) < count).all()
    assert len({c.tobytes() for c in codes}) == count


def test_six_languages(spark):
    """Invented languages, each with letters of its own."""
    alphabets = ["abc", "def", "ghi", "jkl", "mno", "pqr"]
    rows = [(" ".join(a[i % 3] * (1 + i % 4) + a[(i + 1) % 3] for i in range(k, k + 9)), a) for a in alphabets for k in range(12)]
    model = train_languages(spark.createDataFrame(rows, "text string, lang string"))
    names, score, _ = identify([t for t, _ in rows], model)
    assert names == [lang for _, lang in rows] and np.isfinite(score).all()
    assert len(train_languages(spark.createDataFrame(rows, "text string, lang string"), most_languages=4).languages) == 4
    assert np.allclose(decode(model, np.zeros((3, model.codes.shape[1]))).sum(axis=1), 1)


@pytest.mark.parametrize(
    "page",
    [
        f'<nav>Home</nav><article class="post comments-open tag-social"><p>{LONG}</p></article>',
        f'<nav>Home</nav><div class="content has-sidebar"><p>{LONG}</p></div><footer>Us</footer>',
        f"<body><form><nav><a href=/>Home</a></nav><p>{LONG}</p></form></body>",
        f'<div class="widget"><p>{LONG}</p></div><footer>Us</footer>',
    ],
)
def test_names_and_forms_do_not_hide_an_article(page):
    assert main_text(page) == LONG.strip()


def test_the_cut_decides_a_doubtful_section():
    """A list of links between two paragraphs belongs to the text, though by itself it looks like a menu."""
    links = "<div>See <a href=a>the first part</a> too</div>"
    first, middle, last = sections(f"<div>{LONG}</div>{links}<div>{LONG}</div>")
    assert middle.costs()[0] > middle.costs()[1]
    assert "See the first part too" in main_text(f"<div>{LONG}</div>{links}<div>{LONG}</div>")
    assert main_text(links) == ""


def test_deeply_nested_pages_take_time_in_proportion():
    began = time.process_time()
    main_text("<div>x" * 40_000)
    assert time.process_time() - began < 15


def test_many_tasks_read_an_archive(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a/{i}", hashlib.sha512(str(i).encode()).hexdigest() * 3000) for i in range(60)], "page_id long, url string, html string")
    folder = f"{tmp_path}/archive"
    write_archive(pages.repartition(4), folder)
    records = read_archive(spark, folder)
    busy = records.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(busy) == 60 and sum(n > 0 for n in busy) > 1
    assert {(r.page_id, r.html) for r in records.collect()} == {(r.page_id, r.html) for r in pages.collect()}
    assert [(r.page_id, r.url) for r in fetch_records(spark, folder, [17]).collect()] == [(17, "http://a/17")]


def test_no_table_stays_in_the_catalog(spark):
    before = len(spark.catalog.listTables())
    docs = spark.createDataFrame([(i, LONG) for i in range(3)], "doc_id long, text string")
    assert {r.row.doc_id: r.n_removed for r in remove_repeats(docs).collect()}[2] == len(LONG.split())
    assert len(spark.catalog.listTables()) == before


def test_tokens_that_always_occur_together(spark):
    """One address template with 30 words must not make a rule for each of their combinations."""
    template = "/".join(f"part{chr(97 + i // 10)}{chr(97 + i % 10)}x" for i in range(30))
    urls = [f"http://a.net/{template}/{i}" for i in range(30)] + [f"http://a.org/fr/word/{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate([*urls, f"http://b.com/{template}/9", "http://b.com/word"])), "page_id long, url string")
    got = {r.page_id: (r.verdict, r.mined) for r in judge_urls(pages).collect()}
    assert got[60][0] == "block" and len(got[60][1]) == 1
    assert got[61][0] == "allow" and len(got) == 62


def test_licence_places_equal_brute_force(spark, tmp_path):
    texts = ["MIT License mit  license. The mit-license", "GNU GENERAL public License", None, "", "mit licenses", "x " * 4000 + "Apache/License", "Größe9 mit license"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in jobs.license_notices(spark, str(tmp_path)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        at = {name: [i for i in range(len(words)) if words[i : i + len(p.split())] == p.split()] for name, p in PHRASES.items()}
        places = sorted(i for found in at.values() for i in found)
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted(name for name, found in at.items() if found))
