import json
import time
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barworks.llm import line_blocks, resampling, rules, sharding, tool_calls
from barworks.llm.selection import drop_rejected, with_text_hash
from tests.llm.rows import documents, odd_texts, prose


def test_shards_are_even_and_growing_moves_records_only_into_the_new_one(spark, tmp_path):
    df = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("old").alias("slot"))
    rows = sharding.assign_shards(df, ["doc_id"], [1.0] * 5 + [2.0], str(tmp_path)).collect()
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(6)) and all(abs(sizes[s] - 12_000 / 7 * (1 + (s == 5))) < 250 for s in sizes)
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert all(r.grown_shard == 6 for r in moved) and abs(len(moved) - 12_000 / 8) < 200


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    split = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    windows = [tuple(split[i:i + 5]) for i in range(len(split) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(split), sum(map(len, split)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_text_counts_equal_plain_python(spark):
    chance = Random(9)
    texts = odd_texts() + ["a b c d e a b c d e f", "x " * 40, "one line\none line\n \n \n## <b>", "\nÀ b\x85c\x1cd e"]
    texts += [" ".join(chance.choice("abc") for _ in range(chance.randint(0, 60))) for _ in range(80)]
    rows = rules.text_counts(documents(spark, texts)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_rules_find_planted_thresholds():
    chance = np.random.default_rng(3)
    values = {"a": chance.random(3000), "b": chance.random(3000), "noise": chance.random(3000)}
    bad = (values["a"] > 0.8) & (values["b"] < 0.5) | (values["a"] < 0.05)
    found = np.logical_or.reduce([rules.covers(rule, values) for rule in rules.learn_rules(values, bad)])
    assert (found == bad).mean() > 0.98 and (found & ~bad).sum() < 10
    assert rules.learn_rules(values, np.zeros(3000, bool)) == []


def judged_texts() -> tuple[list[str], list[bool]]:
    """Prose, some of it spoilt by symbols, which is what these made-up labels call bad."""
    chance = Random(21)
    texts, bad = [], []
    for i in range(600):
        text = prose(chance, chance.randint(20, 120))
        bad.append(i % 5 == 0)
        texts.append(text.replace(" ", "$$ ##grot ") if bad[-1] else text)
    return texts, bad


@pytest.mark.parametrize("method", ["rules", "resampling"])
def test_unlabelled_documents_are_judged_right(spark, tmp_path, method):
    texts, bad = judged_texts()
    df = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(not b)) for i, b in enumerate(bad) if i % 2], "doc_id long, quality int")
    labels = labels.union(spark.createDataFrame([(0, None), (9999, 1)], labels.schema))
    if method == "rules":
        rows = rules.judge(df, labels, F.expr("quality = 0"), str(tmp_path)).collect()
    else:
        rows = resampling.resample(df, labels, F.expr("quality = 1"), str(tmp_path)).collect()
    kept = {r.doc_id: r.kept for r in rows}
    assert len(rows) == len(texts) + 2
    held_out = range(0, len(texts), 2)
    assert sum(kept[i] != bad[i] for i in held_out) >= 0.98 * len(held_out)


def test_a_share_is_drawn_and_nothing_is_lost_without_labels(spark, tmp_path):
    df, none = documents(spark), spark.createDataFrame([], "doc_id long, quality int")
    assert all(r.kept for r in resampling.resample(df, none, F.expr("quality = 1"), f"{tmp_path}/a").collect())
    half = resampling.resample(df, none, F.expr("quality = 1"), f"{tmp_path}/b", share=0.4).collect()
    assert sum(r.kept for r in half) == round(0.4 * df.count())


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie notice">Accept</div>
%s<aside>More</aside><section id="comments"><p>First!</p></section><form><input>Mail</form><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("article, text", [
    ("<article><h1>A&amp;B</h1><p>wor<b>d</b> one\n two<br>three<p>Z.</p></article>", "A&B word one two three Z."),
    ("<article><p>Before</p><div class='ad'>Buy<div>now</div></div><!-- <p>x</p> --><p>1 < 2 &lt;b&gt;</p></article>", "Before 1 < 2 <b>"),
    ("<div><p>Plain page text.</p><p>Go on.</p></div>", "Plain page text. Go on."),
    ("<article></article>", ""),
])
def test_articles_are_cut_out_whole(article, text):
    assert line_blocks.main_text(PAGE % article) == text


@pytest.mark.parametrize("page, text", [
    ("<div><p>Part one.</p><aside>Box</aside><p>Part two, longer.</p></div>", "Part one. Part two, longer."),
    ("<article><p>One.</p><div class='ad'>Buy</div><div class='newsletter'>Join</div><form>Mail</form><p>Two, longer.</p></article>", "One. Two, longer."),
    ("<p>One.</p><p><a>x</a></p><p><a>y</a></p><p><a>z</a></p><p>Two, longer.</p>", "One. x y z Two, longer."),
    ("<article>One.</article><nav>Menu</nav><article>Two, longer.</article><nav>Menu</nav><p>Imprint</p>", "One. Two, longer."),
    ("<article>Teaser</article><nav>Menu</nav><p>The text itself.</p><aside>Box</aside><p>Its end.</p>", "Teaser The text itself. Its end."),
])
def test_text_on_both_sides_of_dropped_parts_is_kept(page, text):
    assert line_blocks.main_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("<div class='layout no-sidebar'><article>The text.</article></div>", "The text."),
    ("<div class='content with-sidebar'><p>The text.</p></div><p>And more text than before.</p>", "The text. And more text than before."),
    ("<div class='post has-comments'><p>The text.</p></div><p>And more text than before.</p>", "The text. And more text than before."),
    ("<article><p>A text of some length.</p><section id='related-work'>Others.</section></article>", "A text of some length. Others."),
    ("<article><p>A text of some length.</p><section id='related-posts'>Others.</section></article>", "A text of some length."),
    ("<div class='sidebar-wrap'><article>The text.</article><div class='sidebar'>Box</div></div><p>Much longer text that stands outside.</p>",
     "The text. Much longer text that stands outside."),
    ("<form><div class='widget'><p>All text of the page.</p></div></form><p>End.</p>", "All text of the page. End."),
    ("<article>Text.</article><div class='cookie-notice'>A notice that is longer than the text.</div>", "Text."),
    ("<main><p>The text.</p><div id='comments'><article class='comment-body'>A comment longer than the text.</article></div></main>"
     "<aside><article>Teaser</article></aside>", "The text."),
])
def test_only_boilerplate_is_dropped_by_name(page, text):
    assert line_blocks.main_text(page) == text


LONG = "A paragraph of the text that is long enough to be told from the short lines of a page around it."


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>No</title><meta charset=utf-8><body><p>{LONG}</p>", LONG),
    ("<p>One.</p><svg class='i'/><p>Two <svg><text>no</text></svg>three.</p>", "One. Two three."),
    ("<p>One.</p><iframe src='x'><p>Two.</p><object><p>Three.</p>", "One. Two. Three."),
    ("<p>One.</p><script>var a = 1;<p>Two.</p>", "One. Two."),
    ("<article><p>The text of the page.</p></article><p>Imprint</p><p>Copyright</p>", "The text of the page."),
    (f"<p>{LONG}</p><ol class='commentlist'><li>{LONG}</li></ol>", LONG),
    ("<p>a <b and c", "a <b and c"),
    ("<p title=\"x>One.</p><p title='y>Two.</p>", "One. Two."),
])
def test_text_survives_broken_markup(page, text):
    assert line_blocks.main_text(page) == text


def test_line_blocks_find_the_text_of_pages_without_article_marks(monkeypatch):
    page = ("<div class='top'><h1>Site</h1><p>News every day</p><a href='/'>Home</a></div><div><h1>Title</h1></div>"
            f"<div class='a'><p>{LONG}</p><p>Short.</p></div><div>Between</div><div><p>Then</p><p>{LONG}</p><p>The end.</p></div><div class='bottom'>Copyright</div>")
    text = f"Title {LONG} Short. Between Then {LONG} The end."
    assert line_blocks.main_text(page) == text
    monkeypatch.setattr(line_blocks, "SURGE", 0)
    assert line_blocks.main_text(page) == f"Site News every day Home {text} Copyright"


@pytest.mark.parametrize("part", ["<b ", "<b '", "<b \"' ", "<iframe>", "<!-", "<b <i>", "</", "<svg/><object>"])
def test_broken_markup_takes_time_in_proportion(part):
    start = time.perf_counter()
    line_blocks.main_text(f"<p>{LONG}</p>" + part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 20


def test_pages_without_a_layout(spark):
    df = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (3, "just text", "old"), (4, "<p>" + "a b " * 50_000, "old")], "page_id long, html string, text string")
    rows = {r.page_id: (r.text, r.n_chars) for r in line_blocks.extract_articles(df).collect()}
    assert rows == {1: ("", 0), 2: ("", 0), 3: ("just text", 9), 4: (("a b " * 50_000).strip(), 199_999)}


def test_tool_calls_are_linked_ordered_and_checked(spark, tmp_path):
    # A made-up chat log: b uses a, c and d use each other, e repeats, f has no result,
    # and three calls and two results lack an identifier.
    tools = {"get": {"type": "object", "required": ["n"], "properties": {"n": {"type": "integer", "minimum": 0}}}}
    calls = [(1, "b", 1, "get", '{"n": {"$result": "a"}}'), (1, "a", 3, "get", '{"z": 1, "n": 2}'), (1, "c", 4, "get", '{"n": {"$result": "d"}}'),
             (1, "d", 5, "get", '{"n": {"$result": "c"}}'), (1, "e", 6, "get", '{"n": -1}'), (1, "e", 7, "get", "{"), (2, "f", 1, "put", "{}"), (None, "g", 1, "get", "{}"),
             (1, None, 10, "get", '{"n": {"$result": "b"}}'), (1, None, 11, "get", '{"n": {"$result": "c"}}')]
    results = [(1, "a", 4, "two"), (1, "e", 8, "x"), (1, "e", 9, "y"), (2, "h", 2, None), (1, None, 1, "lost"), (None, "g", 2, "lost")]
    linked = tool_calls.link_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"), tools, str(tmp_path)).collect()
    found = {(r.call_id, r.call_turn): (r.step, r.result_turn, r.status, r.errors) for r in linked}
    assert len(linked) == len(found) and found == {
        ("a", 3): (0, 4, "linked", []), ("b", 1): (1, None, "no_result", []), ("c", 4): (None, None, "no_result", []), ("d", 5): (None, None, "no_result", []),
        ("e", 6): (0, 8, "linked", ["$.n is below 0"]), ("e", 7): (0, 9, "linked", ["$ is not JSON"]),
        ("f", 1): (0, None, "no_result", ["the tool is not known"]), ("h", None): (None, 2, "no_call", None),
        ("g", 1): (0, None, "no_result", ["$.n is missing"]), (None, 10): (2, None, "no_result", []), (None, 11): (None, None, "no_result", []),
        (None, None): (None, 1, "no_call", None), ("g", None): (None, 2, "no_call", None)}
    line = next(r.line for r in linked if r.call_id == "a")
    assert line == '{"arguments":{"n":2,"z":1},"id":"a","name":"get","result":"two"}' == tool_calls.canonical(json.loads(line))


def test_call_steps_equal_the_longest_way_through_uses(spark, tmp_path):
    # Made-up calls: a long chain, calls that use several earlier ones, and a circle with a call behind it.
    chance = Random(4)
    uses = {("chain", i): [i - 1] if i else [] for i in range(70)}
    uses |= {("mixed", i): chance.sample(range(i), min(i, chance.choice([0, 1, 1, 1, 2, 3]))) for i in range(60)}
    uses |= {("circle", 0): [2], ("circle", 1): [0], ("circle", 2): [1], ("circle", 3): [2, 4], ("circle", 4): [9]}
    expected = {}
    for (conv, i), used in uses.items():
        if conv != "circle":
            expected[conv, str(i)] = max((expected[conv, str(u)] + 1 for u in used), default=0)
    calls = spark.createDataFrame([(c, str(i), [str(u) for u in used]) for (c, i), used in uses.items()],
                                  "conv_id string, call_id string, uses array<string>")
    rows = tool_calls.call_steps(calls, str(tmp_path)).collect()
    assert len(rows) == len(expected) + 1
    assert {(r.conv_id, r.call_id): r.step for r in rows} == expected | {("circle", "4"): 0}


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    texts, bad = judged_texts()
    copies = [texts[1] + " end", texts[1]]
    documents(spark, [*texts, *copies, None]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(not b), 0) for i, b in enumerate(bad)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    good = {i for i, b in enumerate(bad) if not b}
    assert len(packed - good) <= 2 and len(good - packed) < 0.05 * len(good)
    assert len(texts) + 1 not in packed


def test_documents_keep_their_columns_when_others_are_rejected(spark):
    df = spark.createDataFrame([(1, "a", "x"), (1, "b", "y"), (2, "a", "z")], "doc_id long, text string, text_hash string")
    verdicts = with_text_hash(df).withColumn("kept", F.expr("doc_id = 2 or text = 'b'"))
    assert sorted(map(tuple, drop_rejected(df, verdicts).collect())) == [(1, "b", "y"), (2, "a", "z")]
