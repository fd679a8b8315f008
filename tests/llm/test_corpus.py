"""Corpus operators on small made-up rows, compared with plain rules; odd rows included."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm.components import components
from blotter.llm.decontamination import contamination
from blotter.llm.disclosure import personal_data, sanitised
from blotter.llm.html_text import blocks, main_text
from blotter.llm.line_quality import quality, viterbi
from blotter.llm.mixing import block_slots, mixed
from blotter.llm.near_duplicates import near_duplicates, without_near_duplicates
from blotter.llm.token_counts import recounted, with_token_tree
from blotter.llm.token_files import pack, read_token_ids, unpack, write_token_ids
from blotter.llm.toxicity import toxicity_scores
from blotter.llm.url_filter import judged

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "lo", "mi")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120).split()
    near = [*base[:60], "changed", *base[61:]]
    other = prose(2, 120)
    rows = [
        (1, " ".join(base), "a"), (2, " ".join(near), "a"), (3, " ".join(base).upper(), "b"), (4, other, "a"), (4, other, "a"),
        (5, None, None), (6, "", "b"), (7, " \n ", "b"), (8, "two words", "b"), (9, "Two  words", "a"), (None, prose(3, 5000), "a"),
    ]
    # The last columns have the names of columns that operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"row": F.lit(0), "n": F.lit("x")})


def test_near_duplicates_link_copies_and_leave_odd_rows_alone(docs):
    rows = near_duplicates(docs).collect()
    found = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 11
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, None: None}
    assert sorted(str(r.doc_id) for r in without_near_duplicates(docs).collect()) == ["1", "4", "4", "5", "6", "7", "8", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_contamination_counts_words_in_windows(spark, docs):
    item = " ".join(prose(2, 120).split()[20:35])
    items = spark.createDataFrame([(1, item), (2, "TWO, words"), (3, None), (4, prose(9, 30))], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, items).collect()}
    assert found[4] == (120, 15, ["1"]) and found[8] == (2, 2, ["2"]) and found[9] == (2, 2, ["2"])
    assert found[1] == (120, 0, []) and found[5] == (0, 0, [])
    assert contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_toxicity_finds_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, prose(i, 60) + (" vilefool" if i % 5 == 0 else "") + " " + rng.choice(WORDS)) for i in range(400)] + [(400, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(300, 400)) and scores[400] < 0.5
    assert toxicity_scores(docs, labels.where("toxic = 0")).where("score > 0").count() == 0


def test_mix_stays_within_one_block_of_its_targets(docs, spark):
    slots = {"a": 5, "b": 3, "c": 1, None: 1}
    order = {s: [at for name, _, at in block_slots(slots, slots) if name == s] for s in slots}
    placed = {s: np.isin(np.arange(10), at).cumsum() for s, at in order.items()}
    assert sorted(x for at in order.values() for x in at) == list(range(10))
    assert all(abs(placed[s] - np.arange(1, 11) * n / 10).max() < 1 for s, n in slots.items())
    rows = mixed(docs, block=2).collect()
    assert len(rows) == 11 and len({(r.mix_slot, r.mix_rank) for r in rows}) == 11
    assert mixed(docs.limit(0)).count() == 0


def test_long_mix_of_unequal_sources_does_not_drift(spark):
    sizes = {"large": 3001} | {f"small{i}": 300 + i for i in range(19)}
    total = sum(sizes.values())
    docs = spark.createDataFrame([(f"{s}-{i}", s) for s, n in sizes.items() for i in range(n)], "doc_id string, source string")
    order = [r.source for r in mixed(docs, sizes, block=1).orderBy("mix_slot", "mix_rank").collect()]
    assert len(order) == total
    for s, n in sizes.items():
        assert abs((np.array(order) == s).cumsum() - np.arange(1, total + 1) * n / total).max() < 1


def test_byte_coding_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7, 300], np.uint32)
    assert (unpack(*pack(values), len(values)) == values).all() and len(unpack(b"", b"", 0)) == 0


@needs_tokenizer
def test_token_files_equal_the_tokenizer(docs, scratch, spark):
    from tokenizers import Tokenizer

    write_token_ids(docs, f"{scratch}/ids", TOKENIZER, ["doc_id"], block=500)
    rows = sorted(read_token_ids(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    expected = {r.doc_id: len(Tokenizer.from_file(TOKENIZER).encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in rows} == expected and len(rows) == 11
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]


@needs_tokenizer
def test_counts_follow_edits(docs, spark):
    from tokenizers import Tokenizer

    edits = F.when(F.length("text") > 100, F.expr("array(struct(50L AS start, 58L AS stop, 'x y' AS new), struct(0L AS start, 0L AS stop, 'At ' AS new))"))
    rows = recounted(with_token_tree(docs.drop("n", "row").withColumn("edits", edits), TOKENIZER), TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert len(rows) == 11 and all(r.n_tokens == len(tokenizer.encode(r.text).ids) for r in rows)
    assert all(r.n_chars_encoded < 2000 for r in rows)


def test_page_text_leaves_out_menus_and_recurring_blocks(spark):
    page = "<nav><a>Menu</a></nav><article><h1>A &amp; b</h1><p>One<br>two <b>bold<p>Three</article><div class='comments'>Bad</div>"
    assert "\n".join(t for t, _ in blocks(page)) == "A & b\nOne two bold\nThree"
    plain = [(i, "http://h.org/x", f"<div>Welcome</div><p>Text {i}</p><script>'</p>'</script>") for i in range(6)]
    pages = spark.createDataFrame([*plain, (7, None, None), (8, "no url", "<p")], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in main_text(pages).collect()}
    assert texts == {**{i: f"Text {i}" for i in range(6)}, 7: "", 8: "<p"}


def test_names_of_wrappers_keep_the_article_and_recurring_prose_goes(spark):
    wrapped = "<body class='has-sidebar'><div class='comments-open'>{}<div class='sidebar'><p>Aside</p></div></div><footer><p>Foot</p></footer></body>"
    for inner in ("<article><p>Text</p></article>", "<h1>Text</h1>"):
        assert [t for t, _ in blocks(wrapped.format(inner))] == ["Text"]
    assert [t for t, _ in blocks("<p>Text</p><div class='comments'><p>A much longer comment</p></div>")] == ["Text"]
    pages = [(i, "http://h.org/", f"<article><p>We use a notice on all pages</p><p>Story number {i} of this site</p></article>") for i in range(6)]
    texts = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"Story number {i} of this site" for i in range(6)}


def test_copies_of_a_page_keep_their_text(spark):
    copy = "<div>One text</div><ul><li>and its list</li></ul>"
    pages = [(i, "http://h.org/", copy if i < 6 else f"<div>Other text {i}</div>") for i in range(12)]
    texts = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert texts == {i: "One text\nand its list" if i < 6 else f"Other text {i}" for i in range(12)}


def test_url_verdicts_are_exact(spark):
    urls = ["HTTP://A.Example.com/en/x?q", "http://www.example.com/en/", "http://x.net/de/", "http://bad7.net/", "http://good7.net#/es/", None, "nothing"]
    many = [f"http://{k}{i}.org/" for i in range(3000) for k in ("bad", "good")]
    rows = judged(spark.createDataFrame([(u,) for u in urls + many], "url string"), F.col("key").startswith("bad")).collect()
    assert [(r.host, r.rule, r.verdict) for r in rows[:7]] == [
        ("a.example.com", "example.com/en/", "block"), ("www.example.com", "www.example.com/en/", "allow"), ("x.net", None, "allow"),
        ("bad7.net", None, "block"), ("good7.net", None, "allow"), ("", None, "allow"), ("", None, "allow"),
    ]
    assert all((r.verdict == "block") == r.host.startswith("bad") for r in rows[7:])


def test_hosts_of_a_table_are_blocked(spark):
    pages = spark.createDataFrame([("http://poker-win.example.org/a",), ("http://casino.example.org/",), (None,)], "url string")
    hosts = spark.createDataFrame([("Poker-Win.example.org",), ("poker-win.example.org",), ("elsewhere.org",), (None,)], "host string")
    assert [(r.url, r.verdict) for r in judged(pages, hosts).collect()] == [(pages.first().url, "block"), ("http://casino.example.org/", "allow"), (None, "allow")]


def test_personal_data_and_terms_that_reveal_it(spark):
    # Made-up people and numbers.
    rows = [(i, f"{prose(i, 30)} nickname kim@example.com {prose(i + 50, 30)}") for i in range(4)]
    rows += [(10 + i, prose(100 + i, 60)) for i in range(60)]
    rows += [(80, "card 4111 1111 1111 1111, call +1 (269) 555-3296 or 10.0.0.256 at 10.0.0.7"), (81, None), (82, "1" * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data(docs).collect()}
    assert all([t.value for t in found[i].term] == ["nickname"] for i in range(4))
    assert [len(found[80][k]) for k in ("email", "ip", "card", "phone")] == [0, 1, 1, 1] and found[81].email == []
    clean = docs.where("doc_id = 80").select(sanitised(F.col("text"), F.expr("array(struct(5L AS start, 24L AS end))"))).first()[0]
    assert clean.startswith("card [removed], call")


def test_terms_are_found_far_from_the_entity_and_without_it(spark):
    # Made-up people and addresses.
    rows = [(i, f"Zed, {prose(i, 60)} (Miller, kim@example.com) {prose(i + 50, 30)}") for i in range(8)]
    rows += [(10 + i, prose(100 + i, 60)) for i in range(200)] + [(300, f"{prose(400, 20)} MILLER. {prose(401, 20)} zed-9 Zed!")]
    # One passage in many copies says nothing about its words.
    rows += [(400 + i, f"{prose(500, 40)} copied {prose(501, 40)} lee@example.com {prose(502, 40)} {i}") for i in range(8)]
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert len(found) == len(rows)
    assert all([t.value for t in found[i].term] == ["zed", "miller"] for i in range(8))
    assert [texts[300][t.start : t.end] for t in found[300].term] == ["MILLER", "Zed"] and found[300].email == []
    assert not any(r.term for i, r in found.items() if i >= 10 and i != 300)


def test_quality_rules_and_line_labels(spark):
    good = [(i, "\n".join(prose(10 * i + j, 20).capitalize() + "." for j in range(5))) for i in range(40)]
    bad = [(100 + i, "\n".join(" | ".join(prose(7 * i + j, 12).split()) for j in range(8))) for i in range(40)]
    docs = spark.createDataFrame([*good, *bad, (200, None), (201, "a b c " * 40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(100 + i, 0) for i in range(20)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality(docs, labels).collect()}
    assert all(found[i].kept for i in range(40)) and not any(found[100 + i].kept for i in range(40))
    assert found[200].base_failed and found[201].n_repeat_words == 120 and found[201].base_failed
    assert viterbi(np.array([[0, 2.0], [0.5, 0], [0, 2]]), np.array([[1.0, -1], [-1, 1]])).tolist() == [1, 1, 1]
