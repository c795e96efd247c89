"""URL rules, page texts, quality, personal data and shards on small tables with odd rows."""

from __future__ import annotations

import fnmatch
import random
import re
import time
import zlib

import numpy as np

from spendcheck.llm import boosting, disclosure, main_text, quality, sharding, url_rules

PAGE = (
    "<html><body><nav><a href=/>Home</a></nav><div class=ad>Buy this now.</div><article><h1>Title {0}</h1>"
    "<p>First part of text {0}, with &lt;marks&gt; &amp; more.<p>Second   part,\n which <b>ends</b> here.</article>"
    "<footer>All rights</footer></body></html>"
)


def test_wildcards_match_like_a_regular_expression():
    random.seed(1)
    patterns = ["*.a/**", "a*b", "**", "*", "ab" * 40 + "*", "*a*a**"]
    texts = ["".join(random.choice("ab./") for _ in range(random.randint(0, 8))) for _ in range(500)] + ["ab" * 40 + "a"]
    found = url_rules.WildcardAutomaton(patterns).match([t.encode() for t in texts])
    for k, p in enumerate(patterns):
        same = re.compile(re.escape(p).replace(r"\*\*", ".*").replace(r"\*", "[^/]*"))
        assert found[:, k].tolist() == [bool(same.fullmatch(t)) for t in texts], fnmatch.translate(p)


def test_longest_url_rule_decides(spark):
    urls = {
        "https://EXAMPLE.com/en/1?x=/": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/b": ("a.net", "/es/b", "net/es/", "block"),
        "http://a.org?u=http://b.net/es/": ("a.org", "", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    for r in url_rules.judge_urls(pages).collect():
        assert (r.host, r.path, r.rule, r.verdict) == urls[r.url]


def test_articles_come_without_what_surrounds_them(spark):
    rows = [(i, f"u{i}", PAGE.format(i)) for i in range(60)] + [(70, None, None), (71, "u", ""), (72, "u", "<p>&")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages, main_text.train(pages)).collect()}
    assert all(found[i] == f"Title {i}\nFirst part of text {i}, with <marks> & more.\nSecond part, which ends here." for i in range(60))
    assert found[70] == found[71] == "" and len(found) == 63


def test_names_of_the_layout_do_not_hide_an_article(spark):
    rows = [(i, "u", PAGE.format(i)) for i in range(60)]
    model = main_text.train(spark.createDataFrame(rows, "page_id long, url string, html string"))
    around = [
        ('<body class="single right-sidebar sticky-header">', "</body>"),
        ('<body><div id="content-sidebar-wrap">', '<aside class="sidebar"><article class="post">Read this too.</article></aside></div></body>'),
        ('<body><div class="content"><form id="form"><div class="with-sidebar">', "</div></form></div></body>"),
        ('<body><main class="has-sidebar">', '<section class="comments"><article>A comment.</article></section></main></body>'),
    ]
    pages = [PAGE.format(1).replace("<body>", a).replace("</body>", b) for a, b in around]
    assert main_text.main_texts(pages, model) == main_text.main_texts([PAGE.format(1)], model) * len(pages)
    for html in pages:
        page = main_text.PageBlocks(html)
        says = main_text.block_features(page, page.texts())[0][:, -1]
        assert "\n".join(t for block, t in page.texts() if says[block] > 0) == main_text.main_texts([PAGE.format(1)], model)[0], html


def test_elements_without_an_end_tag_do_not_hide_the_rest():
    pages = [
        "<html><head><title>No</title><body><p>text</p></body></html>",
        "<head><meta charset=utf-8><script>no</script><p>text",
        "<head><title>No</title>text",
        "<head><noscript><img src=a></noscript></head><p>text",
        "<body><div><select><option>no</div><p>text",
        "<div><object>no</div><p>text",
        "<table><tr><td><datalist>no<td>text</table>",
        "<p><a href=/><svg><text>no</a>text",
        "<svg><text>no<p>text",
        "<p>text<svg><foreignObject><div>no</div></foreignObject></svg>",
        "<p>text<noscript><div>no</div>no</noscript>",
    ]
    for html in pages:
        assert [text for _, text in main_text.PageBlocks(html).texts()] == ["text"], html


def test_odd_pages_neither_stop_nor_slow_the_job():
    texts = lambda html: [text for _, text in main_text.PageBlocks(html).texts()]
    assert texts("<p>text<![foo[x]]><![if IE]><p>more<![CDATA[x") == ["text", "more"]
    began = time.process_time()
    assert texts("<div>" * 8000 + "<li>x" * 8000) == ["x"] * 8000
    assert texts("<ul>" + "<li><b>a</b><ul><li>b<li>c</ul>" * 3) == ["a", "b", "c"] * 3
    assert time.process_time() - began < 5


def test_pages_that_name_no_main_part(spark):
    prose = "This sentence is long enough, with its commas and stops, to be taken for the text of an article {}."
    html = "<html><body><div><a href=/>Home</a> <a href=/b>More</a></div><div><p>{}</p><p>{}</p></div><div><a href=/c>Imprint</a></div></body></html>"
    rows = [(i, "u", html.format(prose.format(i), prose.format(-i))) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = main_text.extract_main_text(pages, main_text.train(pages)).collect()
    assert all(r.text == f"{prose.format(r.page_id)}\n{prose.format(-r.page_id)}" for r in found)
    none = pages.where("false")
    assert main_text.extract_main_text(none, main_text.train(none)).count() == 0


def test_no_block_is_kept_inside_a_dropped_one():
    kept = main_text.choose_blocks([-1, 0, 1, 1, 0, 4], np.array([0.0, -5, 2, 2, -1, 3]))
    assert kept.tolist() == [True, False, False, False, True, True]


def test_trees_learn_a_rule_they_were_not_shown_in_full():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 5))
    y = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = boosting.fit(x[:2000], y[:2000])
    assert ((model.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    assert boosting.fit(x[:0], y[:0]).probability(x[:2]).tolist() == [0.5, 0.5]


def test_quality_on_documents_that_were_held_out(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    scored = quality.quality_scores(spark, f"{data_root}/sf0.01").where("held_out").join(labels, "doc_id")
    right = [r.predicted == r.quality for r in scored.collect()]
    assert len(right) > 100 and sum(right) / len(right) > 0.93


def test_every_document_has_a_score(spark, docs, no_docs, texts):
    labels = spark.createDataFrame([(3, 1), (4, None), (5, 7)], "doc_id long, quality int")
    assert quality.score_quality(docs, labels).where("score between 0 and 1").count() == len(texts)
    assert quality.score_quality(no_docs, labels).count() == 0


def test_personal_data_like_plain_patterns():
    random.seed(3)
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    for _ in range(20_000):
        text = "".join(random.choice("a1@.-+ ()%25é_") for _ in range(random.randint(0, 40)))
        found = disclosure.personal_data(text)
        assert [(a, b) for a, k, b in found if k == 0] == [m.span() for m in re.finditer(email, text)]
        small = (m for m in re.finditer(ip, text) if all(int(p) <= 255 for p in m[0].split(".")))
        assert [(a, b) for a, k, b in found if k == 1] == [m.span() for m in small]
    assert disclosure.personal_data("4111 1111 1111 1111, 4111 1111 1111 1112, +1 (555) 010-9999, +123") == [(0, 2, 19), (42, 3, 59)]


def test_a_name_that_gives_an_address_away_is_removed(spark, docs, texts):
    # Nicknames and addresses made up for the test.
    rows = [(i, f"so {n} said q{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]} to {n}@x.org today") for i in range(60) for n in [("zanthor", "milbo")[i % 2]]]
    found = disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(re.fullmatch(r"so \[term\] said q.. to \[email\] today", r.sanitised) for r in found)
    assert disclosure.sanitise(docs).count() == len(texts)


def test_copies_do_not_hide_a_name_that_gives_an_address_away(spark):
    # Nickname and addresses made up for the test.
    letters = "abcdefghijklmnopqrst"
    others = [f"{a}{b}{c} writes to {a}{b}{c}@y.org" for a in letters for b in letters for c in letters[:5]]
    named = [f"item {a * 3} by zanthor, see z1@x.org" for a in letters[:6]]
    apart = " and so on" * 9 + " as zanthor said"
    rows = [*enumerate([*others, *named, *[named[0] + apart] * 60])]
    found = disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).where(f"doc_id >= {len(others)}").collect()
    assert len(found) == 66 and not any("zanthor" in r.sanitised for r in found)


def test_shards_are_even_and_numbered_without_gaps(spark, docs, no_docs, texts):
    rows = [(i, "x" * (i % 50)) for i in range(5000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    size = {s: sum(r["size"] for r in placed if r.shard == s) for s in range(7)}
    assert max(size.values()) - min(size.values()) < 100
    for s in range(7):
        places = sorted(r.slot for r in placed if r.shard == s)
        assert places == list(range(len(places)))
    found = sharding.assign_shards(docs, 3).collect()
    assert sorted(r.text_crc32 for r in found) == sorted(zlib.crc32((t or "").encode()) for _, t in texts)
    assert sharding.assign_shards(no_docs, 3).count() == 0


def test_a_new_shard_takes_only_what_it_needs():
    sizes = {s: 10 + s % 7 for s in range(1000)}
    before = sharding.plan_slots(sizes, 9)
    after = sharding.plan_slots(sizes, 10, before)
    moved = [s for s in sizes if before[s] != after[s]]
    full = [sum(sizes[s] for s in sizes if after[s] == k) for k in range(10)]
    assert len(moved) < 130 and max(full) - min(full) < 0.05 * max(full)


def test_added_documents_move_few_others(spark, tmp_path):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(5500)], "doc_id long, text string")

    def shards(n):
        return {r.doc_id: (r.shard, r["size"]) for r in sharding.assign_shards(docs.where(f"doc_id < {n}"), 7, maps=str(tmp_path)).collect()}

    before = shards(5000)
    assert shards(5000) == before
    after = shards(5500)
    full = [sum(size for shard, size in after.values() if shard == k) for k in range(7)]
    assert sum(after[i] != before[i] for i in before) < 250 and max(full) - min(full) < 0.05 * max(full)
    versions = spark.read.parquet(f"{tmp_path}/{sharding.MAP}/*").groupBy("version").count().collect()
    assert sorted(map(tuple, versions)) == [(v, sharding.SLOTS) for v in (1, 2, 3)]


def test_three_surroundings_are_enough_and_one_is_not(spark):
    # Nicknames and addresses made up for the test.
    letters = "abcdefghijklmnopqrst"
    others = [f"{a}{b}{c} writes to {a}{b}{c}@y.org" for a in letters for b in letters for c in letters[:3]]
    named = [f"item {a * 3} by zanthor, see z1@x.org" for a in letters[:3]]
    rows = [*enumerate([*named, "item uuu by milbo, see m1@x.org", *others])]
    found = disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 4").orderBy("doc_id").collect()
    assert [r.sanitised for r in found] == [*(f"item {a * 3} by [term], see [email]" for a in "abc"), "item uuu by milbo, see [email]"]


def test_places_of_terms_are_found_without_moving_texts(spark, capsys, monkeypatch):
    monkeypatch.setattr(disclosure, "FILTER_BITS", 1 << 15)  # so small that other words pass it too
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        letters = "abcdefghijklmnopqrst"
        terms = [f"{a}{b}{c}" for a in letters for b in letters for c in letters[:5]]
        rows = [(i, f"{t} with x{t}") for i, t in enumerate(terms)] + [(None, "Aaa there"), (0, None)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = disclosure._places_of_terms(docs, spark.createDataFrame([(t,) for t in terms], "term string"))
        assert {r.term: r["count"] for r in found.groupBy("term").count().collect()} == {t: 1 + (t == "aaa") for t in terms}
        found.explain()
        assert not re.search(r"hashpartitioning\([^)]*doc_id", capsys.readouterr().out)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
