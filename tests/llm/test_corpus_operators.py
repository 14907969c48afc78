"""Scoring, mixing, linking and writing corpora, with made-up rows."""

import glob
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from honeyflow.llm.embeddings import link_embeddings
from honeyflow.llm.mixing import _block_shards, mix_sources, plan_mix, split_quotas, targets
from honeyflow.llm.token_shards import END_OF_TEXT, LENGTH, RECORD, permute, read_ranks, tokenizer, write_token_shards
from honeyflow.llm.tool_chats import format_tool_chats
from honeyflow.llm.toxicity import score_toxicity
from honeyflow.llm.url_filter import judge_urls


def test_urls(spark):
    rules = (("allow", "org/"), ("block", "a.org/x"), ("block", "bad.com/"))
    urls = ["http://A.org/x1?q", "https://b.A.org/y", "http://aorg/", "http://a.org", "http://www.bad.com/#f", None, "no url", "s://É.org/p://q#x"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {0: ("a.org", "/x1", "a.org/x", "block"), 1: ("b.a.org", "/y", "org/", "allow"), 2: ("aorg", "/", None, "allow"), 3: ("a.org", "", None, "allow"),
                   4: ("www.bad.com", "/", "bad.com/", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("É.org", "/p://q", "org/", "allow")}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_reputation_passes_from_domain_to_host(spark):
    rules = (("allow", "good.com/ok"), ("block", "bad.com/no"))
    urls = [f"http://h{i % 20}.bad.com/no{i}" for i in range(400)] + [f"http://h{i % 20}.good.com/ok{i}" for i in range(400)]
    urls += ["http://new.bad.com/page", "http://new.good.com/page", "http://h1.bad.com/page"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.url: r.verdict for r in judge_urls(pages, rules).collect()}
    assert [got[u] for u in urls[-3:]] == ["block", "allow", "block"]


def test_toxic_stems_in_new_forms(docs, spark):
    rng = random.Random(4)
    endings = ["a", "os", "ent", "ik", "um", "ery"]

    def text(toxic):
        words = ["".join(rng.choice(["an", "he", "ti", "on", "re"]) for _ in range(3)) for _ in range(40)]
        if toxic:
            words[rng.randrange(40)] = "vrokx" + rng.choice(endings)  # a made-up insult
        return " ".join(words)
    rows = [(i, text(i % 4 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(500)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = score_toxicity(docs([*rows, (900, None), (901, ""), (902, "zz " * 50_000)]), labels)
    got = {r.doc_id: r for r in scored.collect()}
    assert np.mean([got[i].predicted == (i % 4 == 0) for i in range(500, 600)]) >= 0.97
    assert got[900].score == got[901].score and got[900].predicted == 0
    assert scored.columns == ["doc_id", "text", "source", "score", "predicted"] and got[0].source == "a"
    assert score_toxicity(docs([]), labels.limit(0)).count() == 0


def test_targets_share_what_small_sources_leave():
    assert targets({"a": 100, "b": 100, "c": 1}, (1, 2, 3)) == pytest.approx({"a": 66, "b": 132, "c": 3})
    assert targets({}) == {} and targets({"a": 0}) == {"a": 0}


def test_quotas_are_exact():
    quotas = np.array([1000, 0, 7, 333])
    dealt = split_quotas(quotas, 9, np.random.default_rng(1))
    assert (dealt.sum(axis=0) == quotas).all() and np.ptp(dealt.sum(axis=1)) <= 1 and (dealt >= 0).all()


def test_mix_meets_targets(docs):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randint(0, 400)), source) for source, n in (("a", 300), ("b", 60), (None, 9)) for i in range(len(str(source)) * 1000, len(str(source)) * 1000 + n)]
    rows = [(k, t, s) for k, (_, t, s) in enumerate(rows)] + [(9999, None, "a"), (9998, "  lead  and tail ", "b")]
    plan = plan_mix(docs(rows)).collect()
    taken, wanted = {}, {}
    for r in plan:
        used = sum(d.words for d in r.draws)
        assert used <= 3 * r.size
        taken[r.source] = taken.get(r.source, 0) + used
        wanted[r.source] = r.target
    assert {s: round(t) for s, t in wanted.items()} == taken
    mixed = mix_sources(docs(rows))
    assert mixed.columns == ["doc_id", "text", "source", "score"]
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())
    assert mix_sources(docs([])).count() == 0


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 17, 1000, 4097):
        assert sorted(permute(np.arange(n), n)) == list(range(n))


def test_token_shards_hold_every_text(docs, tmp_path):
    rng = random.Random(7)
    rows = [(i, "".join(rng.choice(["the ", "on", "é", "  ", "\n", "x1", "'s"]) for _ in range(rng.randint(0, 3000)))) for i in range(40)] + [(90, None), (91, "")]
    path = str(tmp_path / "shards")
    index = {r.slot: r for r in write_token_shards(docs(rows).coalesce(1), path, read_ranks()).collect()}
    records = np.fromfile(glob.glob(path + "/shard=0/part-*")[0], RECORD)
    assert sorted(index) == list(range(len(records))) and set(records["end"]) == {10}
    by_first, texts = dict(rows), {}
    parts = sorted(index, key=lambda s: (list(by_first).index(index[s].doc_ids[0]), list(by_first).index(index[s].doc_ids[-1])))
    total = sum(r.n_tokens for r in index.values())
    ends = sum(int((records["tokens"][s][:index[s].n_tokens] == END_OF_TEXT).sum()) for s in parts)
    assert ends == len(rows) and math.ceil(total / LENGTH) == len(records)
    for slot in parts:  # texts that end within one sequence come back whole
        ids, docs_here = records["tokens"][slot][:index[slot].n_tokens], index[slot].doc_ids
        pieces = np.split(ids, np.flatnonzero(ids == END_OF_TEXT) + 1)
        for doc_id, piece in list(zip(docs_here, pieces, strict=False))[1:-1]:
            texts[doc_id] = tokenizer(read_ranks()).decode(piece[:-1].tolist())
    assert texts and all(texts[i] == (by_first[i] or "") for i in texts)


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(30, 16))
    x = np.repeat(base, 12, axis=0) + rng.normal(size=(360, 16)) * np.tile(np.linspace(0, 0.35, 12), 30)[:, None]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(400, x[0].tolist(), 0), (401, None, 0), (402, [0.0] * 16, 0), (403, x[1].tolist(), None), (404, [float("nan")] * 16, 1)]
    got = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    full = np.vstack([x, x[:1]])
    unit, label = full / np.linalg.norm(full, axis=1, keepdims=True), np.append(np.arange(360) % 2, 0)
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    expected = close.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in [*range(360), 400]])
    assert (found <= expected).all() and found.sum() >= 0.9 * expected.sum()
    assert got[400].component_id == 0 and not got[400].kept
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in (401, 402, 403, 404))


def test_tool_chats(spark):
    calls = [("a", "find", '{"n":1.0, "q": "x"}'), ("b", "find", '{"q":"$result:a"}'), ("c", "find", '{"q":"$result:d"}'), ("d", "find", '{"q":"$result:c"}'),
             ("e", "nope", "{}"), ("f", "find", '{"q":1}'), ("g", "find", "[")]  # made-up calls
    rows = [(1, 5, "assistant", "hi", calls, None), (1, 2, "tool", "early", None, "a"), (1, 6, "tool", "late", None, "b"), (1, 7, "tool", "?", None, "z"), (2, 0, None, None, None, None)]
    schema = "conv_id long, turn int, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    got = format_tool_chats(spark.createDataFrame([*rows, rows[0]], schema), {"find": {"q": "string", "n": "integer?"}})
    by_id = {r.call_id: r for r in got.where("conv_id = 1").collect()}
    assert by_id["a"].json == '{"arguments":{"n":1,"q":"x"},"id":"a","name":"find","result":"early"}'
    assert {k: r.problem for k, r in by_id.items()} == {None: None, "a": None, "b": None, "c": "circular or missing reference", "d": "circular or missing reference",
                                                        "e": "unknown tool", "f": "q", "g": "not an object", "z": "no call"}
    assert (by_id["a"].place, by_id["a"].level) < (by_id["b"].place, by_id["b"].level)
    assert got.where("conv_id = 2").first().json == "{}"


def test_tool_calls_follow_what_they_use(spark):
    """Long chats in order, and chats whose calls stand before, or in a circle with, what they use."""
    n = 300
    uses = {(1, i): [i - 1] for i in range(1, n)} | {(1, 0): []}  # made-up calls, by chat and turn: the turns whose results they use
    uses |= {(2, 0): [], (2, 1): [4], (2, 2): [1], (2, 3): [2, 0], (2, 4): [], (2, 5): [3, 4]}
    uses |= {(3, 0): [], (3, 1): [2], (3, 2): [3], (3, 3): [1], (3, 4): [9], (3, 5): [0]}
    rows = [(chat, turn, "assistant", "", [(str(turn), "find", '{"q":[' + ",".join(f'"$result:{u}"' for u in own) + "]}")], None) for (chat, turn), own in uses.items()]
    schema = "conv_id long, turn int, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    got = format_tool_chats(spark.createDataFrame(rows, schema), {"find": {"q": "array"}}).where("call_id is not null").collect()
    lost = {(r.conv_id, r.turn) for r in got if r.problem == "circular or missing reference"}
    assert lost == {(3, 1), (3, 2), (3, 3), (3, 4)}
    at = {(r.conv_id, r.turn): (r.place, r.level) for r in got}
    assert all(at[chat, u] < at[chat, turn] for (chat, turn), own in uses.items() for u in own if (chat, turn) not in lost)


def test_vectors_of_every_length_are_compared(spark):
    vectors = [(i, [1.0, 2.0, 3.0]) for i in range(5)] + [(10, [2.0, 1.0]), (11, [4.0, 2.0]), (12, [1.0, -9.0]), (13, [5.0])]
    rows = spark.createDataFrame([(i, "a", v) for i, v in vectors], "vec_id long, label string, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(rows).collect()}
    assert got == {i: (4, 0) for i in range(5)} | {10: (1, 10), 11: (1, 10), 12: (0, 12), 13: (0, 13)}


def test_mixing_keeps_columns_named_like_its_plan(docs):
    rows = docs([(i, "some words here") for i in range(6)])
    mixed = mix_sources(rows.withColumns({"size": F.lit(777), "draws": F.lit("own")}))
    assert mixed.columns == [*rows.columns, "size", "draws"]
    assert {(r.size, r.draws) for r in mixed.collect()} == {(777, "own")}


def test_blocks_are_dealt_as_the_tree_says(spark):
    dealt = split_quotas(np.array([2500, 0, 1, 40]), 60, np.random.default_rng(3))
    blocks = [1000, 3, 1, 40]  # the first source is read two and a half times
    rows = _block_shards(spark, dealt, blocks).collect()
    got = np.zeros_like(dealt)
    for r in rows:
        np.add.at(got, (r.shards, r.nr), 1)
    assert (got == dealt).all()
    assert {(r.nr, r.block): len(r.shards) for r in rows} == {(0, b): 3 - (b >= 500) for b in range(1000)} | {(2, 0): 1} | {(3, b): 1 for b in range(40)}
