"""Text operators against plain Python on small rows that the tests make up."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidemark.llm import bpe, fluency, line_dedup, main_text, mixing, neighbours, quality_model, rules, shingle_join, warc
from tidemark.llm.blocks import sample_by_hash
from tidemark.llm.components import connected_components
from tidemark.llm.queries import default_ranks

SCHEMA = "doc_id long, text string, source string, size string, b string"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed=0):
    """Invented texts with near copies, repeated lines and odd rows."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "  \n\t ", "one", "ONE", "Ünï 中文 it's 12!", "x" * 5000]
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([12, 40, 150]))
        for _ in range(4):
            copy = list(base)
            for _ in range(draw.randint(0, 2)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            for i in range(9, len(copy), 10):
                copy[i] += "\n"
            texts.append(" ".join(copy))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}", "clash", "clash") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "a row without an id", "s1", "", "")], SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_near_duplicates_equal_brute_force(docs, n, percent):
    texts = {r.doc_id: [w.lower() for w in WORD.findall(r.text or "")] for r in docs.filter("doc_id is not null").collect()}
    sets = {i: {tuple(w[k : k + n]) for k in range(max(len(w) - n, 0) + 1)} if w else set() for i, w in texts.items()}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs, n, percent).collect() if r.doc_id is not None}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_duplicates_without_an_id_join_their_group(spark):
    words = [f"w{i}" for i in range(75)]
    near, other = " ".join([*words[:74], "x"]), " ".join(f"v{i}" for i in range(75))
    rows = [(None, near), (None, near), (None, " ".join(["y", *words[1:]])), (4, " ".join(words)), (4, other), (9, other + " z"), (None, None)]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, ((r.doc_id, r.component_id) for r in found))) == sorted(
        map(str, [(None, 4), (None, 4), (None, 4), (4, 4), (4, 4), (9, 4), (None, None)])
    )


def test_index_keys_meet_for_every_pair_within_the_budget():
    draw = np.random.default_rng(0)
    for size in (10, 11, 19, 40, 200):
        band = next(i for i, (hi, _) in enumerate(shingle_join.size_bands(90, size)) if hi >= size)
        segments = shingle_join.size_bands(90, size)[band][1]
        for _ in range(300):
            whole = np.unique(draw.integers(0, 1 << 64, size, np.uint64))
            fewer = np.delete(whole, draw.choice(size, segments - 1, replace=False))
            assert np.intersect1d(shingle_join.index_keys(whole, band, segments), shingle_join.index_keys(fewer, band, segments)).size


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("few", [line_dedup.FEW_LINES, 2])
def test_lines_equal_brute_force(docs, monkeypatch, few):
    monkeypatch.setattr(line_dedup, "FEW_LINES", few)
    seen, expected = [], {}
    for row in sorted((r for r in docs.collect() if r.doc_id is not None), key=lambda r: r.doc_id):
        kept = []
        for line in (row.text or "").split("\n"):
            words, repeat = set(WORD.findall(line)), False
            if words and len(line.strip()) >= 10:
                repeat = any(100 * len(words & s) >= 80 * len(words | s) for s in seen)
                seen.append(words)
            kept += [] if repeat else [line]
        expected[row.doc_id] = None if row.text is None else "\n".join(kept)
    found = line_dedup.drop_repeated_lines(docs, percent=80)
    assert found.columns == [*docs.columns, "removed_lines"]
    assert {r.doc_id: r.text for r in found.collect()} == expected | {None: "a row without an id"}


def test_short_lines_and_lines_without_spaces_are_compared(spark):
    same = "All rights reserved.\n这是一个没有空格的段落它会在两页上出现\nSummary"
    near = "one two three four five six seven eight nine ten"
    rows = [(1, f"{same}\n{near}"), (2, f"{same}\n{near.replace('five', 'other')}")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "Summary"}


def test_mix_meets_targets(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(0, 60), "ab"[i % 3 > 0]) for i in range(3000)] + [(None, "odd row", None), (5, "again", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, slice_rows=200).collect()
    again = mixing.mix_sources(docs.repartition(5), slice_rows=200).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again)) and len(found) == len(rows)
    words = sum(len(WORD.findall(text)) for _, text, _ in rows)
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * words)
    for source in "ab":
        taken = sum(r.copies * r.size for r in found if r.source == source)
        assert taken == pytest.approx(targets[source], rel=0.01)
    assert max(r.copies for r in found) <= 2


def test_rule_order_never_changes_the_verdict(docs):
    rows = {(r.doc_id, r.quality.kept) for r in rules.judge(docs).collect()}
    backwards = docs.withColumn("quality", rules._cascade(list(reversed(rules.RULES)))("text"))
    assert rows == {(r.doc_id, r.quality.kept) for r in backwards.collect()}


def test_rules_keep_other_scripts_and_reject_shouting(spark):
    texts = ["это обычный текст о том как USA и EU ведут дела друг с другом", "THIS IS ALL IN CAPITALS AND GOES ON FOR SOME TIME, YOU SEE"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.quality.kept for r in rules.judge(rows).collect()} == {0: True, 1: False}


def test_rules_keep_numbers_and_scripts_without_spaces(spark):
    # Invented numbers and tokens.
    texts = [
        "4501042323994846 Call us on +1 (984) 555-5227 or 224.228.19.86 if it is for you",
        " ".join(f"这是第{i}个没有空格的句子它比十五个字符还要长一些。" for i in "一二三四五六七八九十百千"),
        " ".join(f"{i}averyveryverylongword" for i in "abcdefghijkl"),
        "?!?! (((( )))) ---- ++++ a.... ,,,, ;;;; :::: !!!! ???? b----",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.quality.kept for r in rules.judge(rows).collect()} == {0: True, 1: True, 2: False, 3: False}


def test_samples_are_bounded_and_repeatable(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    chosen = [{r.doc_id for r in sample_by_hash(table, "doc_id", 500).collect()} for table in (rows, rows.repartition(7))]
    assert chosen[0] == chosen[1] and len(chosen[0]) == 500
    assert sample_by_hash(rows.limit(30), "doc_id", 500).count() == 30


def test_bpe_equals_the_library(docs):
    ranks = default_ranks()
    library = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        assert row.tokens.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_decoding_takes_no_memory_in_python_workers(spark):
    ranks = default_ranks()
    rows = [(0, ([ranks[b"a"], ranks[b"b"]], [1, 2])), (1, ([], [])), (2, None)]
    decoded = bpe.decode(spark.createDataFrame(rows, "doc_id long, tokens struct<ids: array<int>, ends: array<int>>"), ranks)
    assert "EvalPython" not in decoded._jdf.queryExecution().toString()
    assert {r.doc_id: r.decoded and bytes(r.decoded) for r in decoded.collect()} == {0: b"ab", 1: b"", 2: None}


def test_archives_round_trip_and_salvage(spark, tmp_path):
    rows = [(3, "u", "same"), (1, "u\r\nx", "same"), (2, None, None), (None, "u", "same"), (9, "u", "é" * 70000)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/archives")
    found = warc.read_archives(spark, f"{tmp_path}/archives").collect()
    digest = base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert sorted((r.record_id, r.record_type, r.refers_to) for r in found if r.payload_digest == digest) == [
        ("<urn:page:1>", "response", None), ("<urn:page:3>", "revisit", "<urn:page:1>"), ("<urn:page:>", "response", None)
    ]
    assert all(r.quarantined is None for r in found) and {r.payload_bytes for r in found} == {0, 4, 140000}

    members = [warc.write_record(i, "u", b"page" * i, warc.base32_sha1(b"page" * i), None) for i in range(4)]
    plain = [zlib.decompress(m, wbits=31) for m in members]
    broken = members[1][:40] + b"??" + members[1][42:]  # deliberately damaged
    for parts, lost in (([members[0], broken, members[2], b"junk", members[3]], 2), ([plain[0], plain[1][:90], plain[2], plain[3]], 1)):
        records = list(warc.salvage(b"".join(parts)))
        assert [r["record_id"] for r in records if "record_id" in r][-2:] == ["<urn:page:2>", "<urn:page:3>"]
        assert sum("quarantined" in r for r in records) == lost


def test_main_text_of_unseen_layout():
    labelled = ["<nav><a>home page</a></nav><article><p>some words here</p></article><footer>end</footer>"] * 3
    html = "<div id='menu'>Home</div><h2>Title &amp; more</h2><p>First <i>par</i>t.<br></p><div class=ad>Buy</div><p>Second\n part<div class='comments'>nice</div>"
    weights = main_text.learn_weights(labelled)
    assert main_text.main_text(html, weights) == "Title & more\nFirst part.\nSecond part"
    assert main_text.main_text("", weights) == main_text.main_text("<script>x y z</script>", weights) == ""


def test_main_text_survives_names_and_text_around_it():
    labelled = ["<body><div><p>" + "plain words outside " * 200 + "</p></div><article class='comments'><div class=banner><p>some words here</p></div><div class=ad>buy</div></article></body>"] * 100
    weights = main_text.learn_weights(labelled)
    for html in (
        "<body class='no-sidebar'><div><p>The whole text.</p></div></body>",
        "<body class='sidebar'><article class='post comments-open comments'><p>The whole text.</p></article></body>",
        "<div class='banner'><p>The whole text.</p></div><div class='ad'>Buy</div>",
    ):
        assert main_text.main_text(html, weights) == "The whole text."


ARTICLE = "The council met on Monday.\nIt will meet again."


@pytest.mark.parametrize("html", [
    "<p class='notice'>We use cookies<p>The council met on Monday.<p>It will meet again.",
    "<form action='/x'><div><p>The council met on Monday.</p><p>It will meet again.</p></div></form>",
    "<div class='site-header'>Daily News</div><div class='has-sidebar'><p>The council met on Monday.</p><p>It will meet again.</p></div>"
    "<div class='comments-area'>Nice one</div><div class='widget-area'>Archive</div><div id='cookie-notice'>We use cookies</div><div class='site-footer'>Imprint</div>",
    "<form><article><div class='entry-header'>The council met on Monday.</div><p>It will meet again.</p><ol class='comment-list'><li><article>Nice one</article><li>Indeed</ol></article></form>",
    "<ul class='menu'><li>Home<li>News</ul><p>The council met on Monday.<p>It will meet again.<table><tr><td class='ad'>Buy<td class='ad'>Now</table>",
])
def test_main_text_leaves_out_all_but_the_article(html):
    labelled = ["<nav><a>home page</a></nav><article><p>some words here</p></article><footer>end</footer>"] * 3
    assert main_text.main_text(html, main_text.learn_weights(labelled)) == ARTICLE


def test_quality_model_on_held_out_texts(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(w + "!!" * (i % 2) for w in draw.choices(["the", "of", "and", f"w{i}"], k=20)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality_model.train(docs.select("doc_id", "text"), docs.filter("doc_id < 200").select("doc_id", "label"))
    scored = quality_model.score(docs.filter("doc_id >= 200"), weights).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in scored]) > 0.95


def test_neighbours_equal_brute_force_when_all_are_searched(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 8)).round(1)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), k=5, share=1.0).orderBy("query_id", "rank").collect()
    exact = vectors.astype(np.float32).astype(float)
    for q in range(0, 300, 20):
        scores = exact @ exact[q]
        best = [int(i) for i in np.lexsort((np.arange(300), -scores.round(9))) if i != q][:5]
        assert [round(r.score, 6) for r in found if r.query_id == q] == [round(scores[i], 6) for i in best]


@pytest.mark.parametrize("count", [10, 25, 600])
def test_neighbours_at_the_default_share(spark, count):
    vectors = np.random.default_rng(5).normal(size=(count, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id < 10")).collect()
    best = {(q, int(i)) for q in range(10) for i in [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:20]}
    assert len(found) == len(best) == 10 * min(20, count - 1)
    assert len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.85 * len(best)


def test_fluency_prefers_the_order_it_learnt(spark):
    rows = [(i, "the cat sat on the mat " * 5) for i in range(30)] + [(100, "mat the the on sat cat " * 5), (101, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.fluency for r in fluency.score(docs, fluency.train(docs.filter("doc_id < 100"))).collect()}
    assert scores[0].mean_log_likelihood > scores[100].mean_log_likelihood + 0.5
    assert scores[101].n_tokens == 0 and scores[101].log_likelihood == 0


def test_fluency_tells_rare_words_from_unknown_ones(spark):
    # Invented words, each in too few texts to be among the most frequent.
    draw = random.Random(4)
    words = [f"w{i}" for i in range(2000)] * 8
    draw.shuffle(words)
    docs = spark.createDataFrame([(i, " ".join(words[i::400])) for i in range(400)], "doc_id long, text string")
    texts = spark.createDataFrame([(0, " ".join(words[:2000])), (1, " ".join(f"{w}qx" for w in words[:2000]))], docs.schema)
    means = {r.doc_id: r.fluency.mean_log_likelihood for r in fluency.score(texts, fluency.train(docs)).collect()}
    assert means[0] > means[1] + 1


def test_fluency_sees_further_than_the_next_word(spark):
    rows = [(i, f"{'ab'[i % 2]} m " * 20) for i in range(40)] + [(100, "a m b m " * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.fluency for r in fluency.score(docs, fluency.train(docs.filter("doc_id < 100"))).collect()}
    assert min(scores[0].mean_log_likelihood, scores[1].mean_log_likelihood) > scores[100].mean_log_likelihood + 0.5


def test_empty_tables(spark, empty):
    ranks = default_ranks()
    labels = spark.createDataFrame([], "doc_id long, label int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        shingle_join.near_duplicates(empty), line_dedup.drop_repeated_lines(empty), mixing.mix_sources(empty), rules.judge(empty),
        bpe.decode(bpe.encode(empty, ranks), ranks), fluency.score(empty, fluency.train(empty)), neighbours.nearest(vectors, vectors),
        quality_model.score(empty, quality_model.train(empty, labels)), main_text.extract(empty.withColumn("html", F.col("text"))),
    ]
    assert [x.count() for x in results] == [0] * len(results)
