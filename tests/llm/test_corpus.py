"""The corpus operators against brute force on small rows, odd ones included. All texts are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from surgescope.llm.contamination import find_contamination
from surgescope.llm.fingerprints import compare_fingerprints, edited, fingerprint, likeness
from surgescope.llm.html import extract_pages, main_text, minimum_cut
from surgescope.llm.language import identify, predict_languages, train_languages
from surgescope.llm.licenses import scan_licenses
from surgescope.llm.mixing import mix_sources
from surgescope.llm.repeats import remove_repeats
from surgescope.llm.simhash import near_duplicates, near_links, simhash
from surgescope.llm.urls import judge_urls, mine_rules
from surgescope.llm.warc import read_archive, write_archive

SCHEMA = "doc_id long, text string, source string, lang string, size long, row string, kept string, label string"


def words(first: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(first, first + count))


DOCS = [
    (1, words(0, 40), "b", "en"),
    (2, words(100, 30) + " " + words(5, 25), "a", "en"),
    (3, words(0, 40), None, "fr"),
    (4, None, "a", None),
    (5, "", "b", "en"),
    (6, "so " * 60, "c", "de"),
    (7, words(200, 5000), "c", "de"),
    (8, "Released under the MIT License. " + words(300, 25), "c", "en"),
    (None, words(100, 30), None, None),
    (9, "one", "d", "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*d, 1, "x", "y", "z") for d in DOCS], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets(docs, none):
    rows = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    for r in rows:
        assert r.target <= 2 * r.source_size
        if r.source is not None:
            assert abs(taken[r.source] - r.target) <= 1
    assert mix_sources(none).count() == 0


@pytest.mark.parametrize("chunk_bytes", [100, 2_000_000])
def test_repeats_match_brute_force(docs, none, chunk_bytes):
    seen, want = set(), {}
    for i, text, *_ in sorted(DOCS, key=lambda d: (d[0] is None, d[0])):
        w = (text or "").split()
        gone = [False] * len(w)
        for s in range(len(w) - 19):
            span = tuple(w[s : s + 20])
            if span in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(span)
        want[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    rows = remove_repeats(docs, chunk_bytes=chunk_bytes).select("row.doc_id", "n_words", "n_removed", F.col("kept")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == want
    assert remove_repeats(none).count() == 0


def test_near_duplicates(docs, none):
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got[1] == got[3] == 1
    assert got[4] == got[5] == 4
    assert got[7] == 7
    assert near_duplicates(none).count() == 0
    assert simhash(None) == simhash(" \n") == 0


@pytest.mark.parametrize(("blocks", "shard_rows"), [(1, 40_000), (2, 40_000), (4, 40_000), (4, 8)])
def test_links_join_all_near_codes(spark, blocks, shard_rows):
    codes = [(base * 0x9E3779B97F4A7C15 % 2**63) ^ flip for base in range(1, 9) for flip in (0, 7, 63, 1 << 40, 1 << 62)]
    links = near_links(spark.createDataFrame([(c,) for c in codes], "code long"), 3, blocks, shard_rows).collect()

    def groups(pairs):
        root = {c: c for c in codes}
        for _ in codes:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert groups(links) == groups([(a, b) for a in codes for b in codes if (a ^ b).bit_count() <= 3])


def test_language_of_held_out_texts(spark, docs, none):
    en, fr = "the thing that was with her this morning", "les choses que nous avons dans cette maison"
    rows = [(i, (en if i % 2 else fr) + f" {i}", "en" if i % 2 else "fr") for i in range(40)]
    model = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    names, score, _ = identify(["this was the morning", "dans les maisons", None, "123 !"], model)
    assert names == ["en", "fr", "und", "und"]
    assert score.min() >= 0 and score.max() <= 1
    assert predict_languages(docs, model).count() == len(DOCS)
    assert {r.lang_pred for r in predict_languages(docs, train_languages(none)).collect()} == {"und"}


def test_copies_count_once_in_training(spark):
    def model(copies):
        rows = [(f"the thing number {i}", "en") for i in range(50)] + [(f"une maison {i}", "fr") for i in range(3)] * copies
        return train_languages(spark.createDataFrame(rows, "text string, lang string"), per_language=5)

    once, often = model(1), model(2000)
    assert once.languages == often.languages == ("en", "fr")
    assert (once.weights == often.weights).all()


def test_fingerprints_follow_the_next_document(docs, none):
    got = {r.doc_id: r for r in compare_fingerprints(docs).collect()}
    order = sorted(DOCS, key=lambda d: -1 if d[0] is None else d[0], reverse=True)
    for this, following in zip(order, [*order[1:], order[0]], strict=True):
        text, other = this[1] or "", following[1] or ""
        row = got[this[0]]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited(text, other).encode()).hexdigest()
        assert row.near_next == likeness(fingerprint(text), fingerprint(other))
    assert compare_fingerprints(none).count() == 0
    shared = likeness(fingerprint(words(0, 3000)), fingerprint(words(0, 1500) + " " + words(9000, 1500)))
    assert abs(shared - 1 / 3) < 0.15


def test_contamination_counts_words_inside_windows(spark, docs, none):
    items = [(1, words(10, 20)), (2, "One"), (3, None), (4, words(9000, 13)), (5, words(12, 13))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r["items"], r.contaminated) for r in find_contamination(docs, benchmark).collect()}
    assert got[1] == got[2] == (20, ["1", "5"], True)
    assert got[9] == (1, ["2"], True)
    assert got[4] == (0, [], False) and got[7] == (0, [], False)
    assert find_contamination(none, benchmark).count() == 0
    assert find_contamination(docs, benchmark.where("item_id = 3")).where("contaminated").count() == 0


def test_licenses(docs, none):
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert (got[8].places, got[8].labels, got[8].score) == ([3], ["mit"], 1.0)
    assert (got[4].n_words, got[4].places, got[4].labels, got[4].score) == (0, [], [], 0.0)
    assert scan_licenses(none).count() == 0


def test_common_licence_wordings(spark):
    wordings = {
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-SA 4.0": "cc-by-sa",
        "Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa",
        "Licensed under CC0": "cc0",
        "Released under the ISC License": "isc",
        "made available under the terms of the Eclipse Public License v2.0": "epl",
    }
    docs = spark.createDataFrame([(i, f"{words(0, 9)} {t}. {words(9, 9)}") for i, t in enumerate(wordings)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in scan_licenses(docs).collect()}
    assert all(label in got[i] for i, label in enumerate(wordings.values())), got
    assert got[0] == ["cc-by"] and got[1] == ["cc-by-sa"]


def test_urls(spark):
    urls = ["http://A.example.net/en/1", "http://x.net/1?a", "http://example.com/de/", "http://a.org/fr/2#x", "http://b.org", "none", None, "http://xnet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("x.net", "/1", "net/", "block")
    assert got[2][2:] == ("example.com/de/", "block") and got[3][2:] == ("org/fr/", "allow")
    assert got[4][:3] == ("b.org", "", None) and got[5][:3] == got[6][:3] == ("", "", None) and got[7][2] is None
    assert judge_urls(pages.where("page_id < 0")).count() == 0


def test_rules_may_need_many_tokens(spark):
    rows = [(list("abcd"), "block")] * 5 + [(list(t), "allow") for t in ("abc", "abd", "acd", "bcd")] * 5
    rules = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string")).collect()
    assert (list("abcd"), "block") in [(r.needs, r.verdict) for r in rules]


PAGE = (
    "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1>"
    "<p>First  line<br>goes on<p>Second <b>line</b>.</article><section class=comments><p>Nice!</p></section><footer>Us</footer></body></html>"
)


@pytest.mark.parametrize("wrapper", ["div class='has-sidebar'", "div id=share-page", "form id=page", "main class=with-header"])
def test_layout_names_around_an_article_do_not_hide_it(wrapper):
    text = "A & B\nFirst line goes on\nSecond line."
    tag = wrapper.split()[0]
    wrapped = PAGE.replace("<article>", f"<{wrapper}><article>").replace("</article>", f"</article></{tag}>")
    assert main_text(wrapped) == text
    assert main_text(PAGE.replace("<body>", "<body class='single right-sidebar'>")) == text
    assert main_text(PAGE.replace("<p>Nice!</p>", "<article><p>Nice!</p></article>")) == text


def test_page_text_and_archive(spark, tmp_path):
    assert main_text(PAGE) == "A & B\nFirst line goes on\nSecond line."
    assert minimum_cut([(0, 5), (1, 0), (9, 0)], [(0, 1, 2.0), (1, 2, 0.5)]) == [True, True, False]
    rows = [(3, "http://a/\n", PAGE), (1, None, PAGE), (2, "u", "tiny"), (5, "u", "tiny"), (4, "u", None), (None, "u", PAGE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_pages(pages).collect()}[4] == ""
    folder = f"{tmp_path}/archive"
    write_archive(pages, folder)
    got = {r.page_id: (r.record_type, r.refers_to, r.html, r.payload_bytes) for r in read_archive(spark, folder).collect()}
    size = len(PAGE.encode())
    assert got[1] == ("response", None, PAGE, size) and got[3] == ("revisit", 1, None, size) and got[None][:2] == ("revisit", 1)
    assert got[2] == got[5] == ("response", None, "tiny", 4) and got[4] == ("response", None, "", 0)
