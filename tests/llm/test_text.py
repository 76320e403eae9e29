"""Tokens, packing, chat formatting, extraction, mixing and fingerprints."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from daymark.llm import chat, extraction, mixing, order_minhash, packing, token_counts
from daymark.llm.queries import tokenizer

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BPE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
#: Made up for the test: odd white space, scripts, emoji and control strings.
ODD = ["", " ", "a", "  two  spaces ", "line\n\n\tnext   x", "naïve Straße ÉTÉ", "日本語のテキスト", "👩‍🚀 ok 😀😀", "it's we'll 'd 12345",
       "<|endoftext|>", "a<|endoftext|>b", "▁under▁score", "́́e", "x" * 5000, "tail \n ", "\x00\x1f\x85 z"]


def texts(spark, rows):
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id bigint, text string")


def test_counts_equal_the_unigram_tokenizer(spark):
    vocabulary = token_counts.unigram_vocabulary(PIECES)
    tokenizer = Tokenizer(models.Unigram([("<unk>", -50.0), *vocabulary], 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    rng = random.Random(3)
    mixed = ["".join(rng.choice("abetion ▁é日\n.,0") for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [*ODD, *mixed]
    got = texts(spark, [*rows, None]).select("doc_id", token_counts.count_tokens(F.col("text"), PIECES).alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == {i: len(tokenizer.encode(t).ids) for i, t in enumerate(rows)} | {len(rows): 0}


@pytest.mark.parametrize(("length", "pool"), [(1024, 2000), (16, 5)])
def test_packing_keeps_every_token_once_and_pads_nothing(spark, length, pool):
    rng = random.Random(4)
    long = [" ".join(rng.choice(["sun", "rain", "Schnee", "été"]) for _ in range(rng.randrange(400))) for _ in range(60)]
    rows = [*ODD, *long, None]
    docs = texts(spark, rows).withColumn("length", F.lit("x")).repartition(3)
    got = packing.pack(docs, BPE, length=length, pool_documents=pool).toPandas()
    tokenizer = Tokenizer.from_file(BPE)
    for doc, pieces in got.groupby("doc_id"):
        pieces = pieces.sort_values("start")
        want = [*tokenizer.encode(rows[doc] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(map(bytes, pieces["ids"])), dtype="<u4").tolist() == want
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
        assert (pieces["doc_tokens"] == len(want)).all()
    assert got["doc_id"].nunique() == len(rows)
    for _, sequence in got.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        total = int(sequence["length"].sum())
        assert total <= length and total & (total - 1) == 0


def test_packing_balances_cost():
    packer = packing.Packer(1024, 100.0, 0)
    rng = np.random.default_rng(6)
    for doc, size in enumerate(rng.integers(1, 700, 400)):
        packer.add(doc, np.ones(size, dtype="<u4"))
    packer.pack()
    placed = packer.taken()
    cost = placed.assign(cost=packing.attention_cost(placed["length"], 100.0)).groupby("sequence_id")["cost"].sum()
    assert cost.std() / cost.mean() < 0.35


def test_no_documents_no_pieces(spark):
    assert packing.pack(texts(spark, []), BPE).collect() == []


def test_conversations_read_back_exactly(spark):
    # Made up: turns that hold control strings, escaped ones, odd white space and nothing.
    said = ["<|endoftext|>", r"<\|endoftext|> <\\| <| |>", " leading", "\n\nlines\n", "é😀é", "", None, r"\### Assistant: </turn> ok"]
    rows = [(1, i, "user" if i % 3 == 0 else "assistant", t) for i, t in enumerate(said)]
    rows += [(2, 0, None, "no role"), (2, None, "assistant", "no number"), (3, 0, "assistant", "twice"), (3, 0, "assistant", "twice")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("formatted", F.lit(1))
    out = chat.format_conversations(frame, BPE).withColumns({
        "turns": chat.read_turns(F.col("formatted")), "learned": chat.read_learned(F.col("formatted"), F.col("loss_spans"))})
    got = {r.conv_id: r for r in out.collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r, t or "") for _, _, r, t in rows[:8]]
    assert got[1].learned == "".join(t or "" for _, _, r, t in rows[:8] if r == "assistant")
    assert [(t.role, t.text) for t in got[2].turns] == [("assistant", "no number"), ("", "no role")]
    assert got[3].learned == "twicetwice"
    tokenizer = Tokenizer.from_file(BPE)
    for row in got.values():
        assert row.token_ids == tokenizer.encode(row.formatted, add_special_tokens=False).ids
        masked = [i for i, m in zip(row.token_ids, row.loss_mask, strict=True) if m]
        assert tokenizer.decode(masked, skip_special_tokens=False) == "".join(row.formatted[s.begin:s.end] for s in row.loss_spans)
    assert chat.format_conversations(frame.limit(0), BPE).collect() == []


def test_mark_must_be_a_special_token(spark):
    frame = spark.createDataFrame([(1, 0, "user", "x")], "conv_id bigint, turn bigint, role string, text string")
    with pytest.raises(Exception, match="not a special token"):
        chat.format_conversations(frame, BPE, mark="###").collect()


#: Made up for the test.
PAGES = {
    "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>Of.<p>x&nbsp;\n y<br>z</article><footer>&copy; me</footer>": "A & B\nOf.\nx y z",
    "<script>if (a < b) { w('<article>no</article>') }</script><article><p>yes, <b>bold <a href=x>link</a></p></article>": "yes, bold link",
    "<body><div class='ad'>Buy now</div><main><p>One.</p><form><p>Mail</p></form><div id=comments><p>Reader words here</p></div><p>Two.</p></main>": "One.\nTwo.",
    "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Text</p></article><aside>More to read</aside>": "Title\nText",
    "<!-- <article>hidden</article> --><style>p{}</style>": "",
    "<article><p>cut off in the mid": "cut off in the mid",
    "": "",
}


def test_main_text_of_pages(spark):
    rows = spark.createDataFrame([*PAGES.items(), (None, "")], "html string, want string")
    for row in rows.withColumn("text", extraction.extract(F.col("html"))).collect():
        assert row.text == row.want, row.html


STORY = [
    "A heron has moved in", "It stands in the mill pond every morning and looks as if it had always stood there, grey and patient.",
    "Nobody minds.", "The miller says that it eats the fish nobody else wants, and that he has grown used to company at breakfast.",
]
STORY_HTML = f"<h1>{STORY[0]}</h1>" + "".join(f"<p>{p}</p>" for p in STORY[1:])
MENU = "<div><a href=/>Front page</a> <a href=/a>Archive</a></div>"
STORIES = "<ul>" + "".join(f"<li><a href=/{i}>Another story, number {i}</a></li>" for i in range(8)) + "</ul>"


@pytest.mark.parametrize("page", [
    f"<form>{MENU}<article>{STORY_HTML}</article><p>Send us your own story of a heron by the end of May</p></form>",
    f"<div class=widget>{MENU}<article>{STORY_HTML}</article></div>",
    f"<div class='layout sidebar'><article>{STORY_HTML}</article><aside>Most read this week</aside></div>",
    f"<article>{STORY_HTML}{STORIES}</article>",
    f"<article>{STORY_HTML}<ul><li><a href=/1>Birds</a><li><a href=/2>Ponds</a><li><a href=/3>Mills and millers</a></ul></article>",
    f"<form id=page><div class=ads><main>{STORY_HTML}{STORIES}</main></div><footer>Printed by the river</footer></form>",
    f"<article>{STORY_HTML}</article><section class=comments>" + "<article><p>I saw it too, and it was huge.</p></article>" * 40 + "</section>",
])
def test_articles_in_misleading_places(page):
    assert extraction.main_text(f"<html><body>{page}</body></html>") == "\n".join(STORY)


def test_long_pages_are_kept_whole():
    page = "<article>" + "<p>word <i>word</i></p>" * 30_000 + "</article>"
    assert extraction.main_text(page) == "\n".join(["word word"] * 30_000)
    assert extraction.main_text("<article>" + "<div>" * 20_000 + "deep") == "deep"


def slots_of_blocks(weights, blocks):
    slots = {source: np.zeros(0, np.int64) for source in weights}
    for x in mixing.schedule(weights, blocks):
        assert x.first == len(slots[x.source])
        turn, place = np.divmod(np.arange(x.blocks), len(x.slots))
        slots[x.source] = np.r_[slots[x.source], x.begin + turn * x.period + x.slots[place]]
    return slots


@pytest.mark.parametrize("weights", [
    {"a": 1.0, "b": 1.0, "c": 2.0}, {"a": 31_415, "b": 4, None: 68_581}, {"a": 97.0, "b": 2.0, None: 1.0}, {"a": 3.0},
    {"hot": 9.5 ** 0.5} | {f"s{i}": 1.0 for i in range(19)}, {"a": 1.0, "b": 0.5 ** 0.5, "rare": 0.00028},
])
def test_schedule_stays_within_one_block_of_the_weights(weights):
    count, total = 20_000, sum(weights.values())
    slots = slots_of_blocks(weights, dict.fromkeys(weights, count))
    assert sorted(s for each in slots.values() for s in each) == list(range(count * len(weights)))
    until = min(int(each[-1]) for each in slots.values()) + 1
    assert until >= count
    for source, weight in weights.items():
        placed = np.searchsorted(slots[source], np.arange(until + 1))
        assert np.abs(placed - np.arange(until + 1) * weight / total).max() < 1


def test_sources_that_last_longer_go_on_in_proportion():
    slots = slots_of_blocks({"a": 1.0, "b": 1.0, "c": 3.0}, {"a": 5, "b": 100, "c": 300})
    first = int(slots["a"][-1]) + 1
    for source, share in (("b", 0.25), ("c", 0.75)):
        later = slots[source][slots[source] >= first] - first
        placed = np.searchsorted(later, np.arange(300))
        assert np.abs(placed - np.arange(300) * share).max() < 1


def test_a_schedule_of_billions_of_blocks_is_short():
    weights, blocks = {"a": 70_000, "b": 29_999, "c": 1}, {"a": 3_000_000_000, "b": 50, "c": 20_000}
    found = mixing.schedule(weights, blocks)
    assert sum(len(x.slots) for x in found) < 300_000
    assert {s: sum(x.blocks for x in found if x.source == s) for s in weights} == blocks


def test_mix_keeps_all_rows_and_the_weights(spark):
    rng = random.Random(8)
    rows = [(i, "w" * rng.randrange(50, 150), "abc"[min(i % 6, 2)], i) for i in range(3000)]
    rows += [(5000, None, "a", 1), (5001, "", None, 1), (5002, "x" * 9000, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, mix_slot int")
    weights = {"a": 1.0, "b": 1.0, "c": 2.0, None: 0.01}
    got = mixing.mix(docs, weights, block_chars=1000, part_slots=100, bucket_docs=500).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert [(r.mix_slot, r.mix_start) for r in got] == sorted((r.mix_slot, r.mix_start) for r in got)
    share = Counter()
    for r in got[:1200]:
        share[r.source] += len(r.text or "")
    assert share["c"] / share["a"] == pytest.approx(2, rel=0.1)
    assert share["b"] / share["a"] == pytest.approx(1, rel=0.1)
    with pytest.raises(ValueError, match="without a weight"):
        mixing.mix(docs, {"a": 1.0})
    assert mixing.mix(docs.limit(0), mixing.tempered_weights(docs.limit(0))).collect() == []


def brute_signature_items(text, width=3):
    words = re.split(r"\s+", text.strip())
    seen = Counter()
    items = set()
    for i in range(max(1, len(words) - width + 1)):
        shingle = tuple(words[i:i + width])
        items.add((shingle, seen[shingle]))
        seen[shingle] += 1
    return items


def test_likeness_follows_shared_and_ordered_shingles(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(4000)}" for _ in range(1200)]
    edited = list(words)
    for i in range(0, 1200, 60):
        edited[i] = "changed"
    moved = [w for i in range(0, 1200, 30)[::-1] for w in words[i:i + 30]]
    other = [f"v{rng.randrange(4000)}" for _ in range(1200)]
    repeated = ["again and again"] * 300
    rows = [" ".join(t) for t in (words, words, edited, moved, other, repeated, repeated[:150])]
    signed = texts(spark, rows).select("doc_id", order_minhash.signature(F.col("text"), size=256).alias("s"))
    pairs = signed.alias("a").join(signed.alias("b"), F.expr("a.doc_id < b.doc_id")).select(
        F.col("a.doc_id"), F.col("b.doc_id").alias("other"), order_minhash.likeness(F.col("a.s"), F.col("b.s")).alias("near"))
    near = {(r.doc_id, r.other): r.near for r in pairs.collect()}
    shared = brute_signature_items(rows[0]) & brute_signature_items(rows[2])
    either = brute_signature_items(rows[0]) | brute_signature_items(rows[2])
    assert near[0, 1] == 1
    assert near[0, 2] == pytest.approx((len(shared) / len(either)) ** 2, abs=0.12)
    assert near[0, 3] < 0.75 < near[0, 2]
    assert near[0, 4] < 0.05
    assert near[5, 6] < 0.7


def test_half_edited_short_texts_share_entries(spark):
    rng = random.Random(10)
    words = [[f"w{rng.randrange(10**6)}" for _ in range(22)] for _ in range(400)]
    rows = [" ".join(t) for text in words for t in (text, [*text[:12], *(f"v{rng.randrange(10**6)}" for _ in range(10))])]
    pairs = texts(spark, rows).select(F.expr("doc_id div 2").alias("pair"), order_minhash.signature(F.col("text")).alias("s"))
    near = pairs.groupBy("pair").agg(F.collect_list("s").alias("s")).select(
        order_minhash.likeness(F.col("s")[0], F.col("s")[1]).alias("near"))
    found = np.array([r.near for r in near.collect()])
    assert found.mean() == pytest.approx((10 / 30) ** 2, abs=0.03)
    assert (found == 0).mean() < 0.01


def test_signatures_of_odd_texts(spark):
    rows = [None, "", " \n", "one", "one two", "a a a a a a", "a a a a a", "word " * 60_000]
    got = texts(spark, rows).select("doc_id", order_minhash.as_text(order_minhash.signature(F.col("text"))).alias("s")).collect()
    found = {r.doc_id: r.s for r in got}
    assert found[0] == found[1] == found[2]
    assert len(set(found.values())) == 6
    assert all(re.fullmatch("[0-9a-f]{256}", s) for s in found.values())


def test_large_ids_stay_exact_beside_null_ones(spark):
    large = 1152921504606846977
    docs = spark.createDataFrame([(large, "one"), (None, "two"), (3, None)], "doc_id bigint, text string").coalesce(1)
    pieces = packing.pack(docs, tokenizer("byte_bpe_50k.json")).collect()
    assert {r.doc_id for r in pieces} == {large, None, 3}
    turns = docs.selectExpr("doc_id as conv_id", "0 as turn", "'user' as role", "text").coalesce(1)
    rows = chat.format_conversations(turns, tokenizer("byte_bpe_50k.json")).collect()
    assert {r.conv_id for r in rows} == {large, None, 3}
