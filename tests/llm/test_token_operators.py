"""Packing, token alignment and prefix tries against plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from honeyflow.llm import alignment, packing, prefix_trie
from honeyflow.llm.byte_pairs import encoding, read_vocabulary

# Texts made up for the tests: empty, missing, repeated, odd bytes, markers, and one longer than a window.
TEXTS = [None, "", "one two", "one two", " two  spaces and a tab\t", "<|endoftext|> </s>", "é中文😀\x00\n\n", "a" * 3000, "long text, " * 3000,
         *[f"text {i} " * i for i in range(1, 60)]]


@pytest.fixture
def texts(docs):
    return docs([(i, text) for i, text in enumerate(TEXTS)] + [(None, "no id"), (3, "one two")])


def _tokens(text):
    return np.append(encoding(read_vocabulary()).encode(text or "", allowed_special="all"), packing.END_OF_DOCUMENT).astype("<u4")


def test_packing_puts_every_token_into_one_full_window(texts):
    rows = texts.select("doc_id", "text").collect()
    windows = packing.pack_documents(texts.coalesce(1), read_vocabulary()).collect()
    found = defaultdict(list)
    for w in windows:
        assert [p.offset for p in w.parts] == np.cumsum([0, *[p.length for p in w.parts]]).tolist()[:-1]
        assert len(w.tokens) == 4 * sum(p.length for p in w.parts)
        for p in w.parts:
            found[p.doc_id, p.doc_tokens].append((p.start, w.tokens[4 * p.offset:4 * (p.offset + p.length)]))
    assert sum(len(w.tokens) != 4 * w.context for w in windows) <= 1
    assert len({w.sequence_id for w in windows}) == len(windows)
    want = Counter((r.doc_id, _tokens(r.text).tobytes()) for r in rows)
    for (doc_id, text), copies in want.items():
        parts = sorted(found[doc_id, len(text) // 4])
        if copies == 1:
            assert b"".join(p for _, p in parts) == text
        else:  # equal rows, of which none is cut here
            assert parts == [(0, text)] * copies
    assert sum(len(w.tokens) for w in windows) == sum(len(text) * n for (_, text), n in want.items())


def test_packing_balances_steps():
    costs = [i * i for i in range(64)]
    step = packing.balanced(costs, 8)
    sums = np.bincount(step, costs)
    assert np.bincount(step).tolist() == [8] * 8 and sums.max() < 1.1 * sums.min()


def test_packing_of_nothing(docs):
    assert packing.pack_documents(docs([]), read_vocabulary()).count() == 0


def _aligned(text, a, b, text_a, text_b):
    """The groups of one text, by walking along both sides."""
    ids_a, ids_b = a.encode_ordinary(" " + text), b.encode(text)
    groups, own, sizes, at = [], ([], []), [0, 0], [0, 0]
    if not text or b"".join(text_b[i] for i in ids_b) != (" " + text).encode():
        return []
    while at[0] < len(ids_a) or at[1] < len(ids_b):
        side = int(sizes[0] > sizes[1])
        token = (ids_a, ids_b)[side][at[side]]
        own[side].append(token)
        at[side] += 1
        sizes[side] += len((text_a, text_b)[side][token])
        if sizes[0] == sizes[1]:
            groups.append(own)
            own = ([], [])
    return groups


@pytest.mark.parametrize("large", [4096, 2])
def test_alignment_equals_a_walk_along_both_sides(large, monkeypatch):
    monkeypatch.setattr(alignment, "LARGE_GROUP", large)
    import pyarrow as pa

    files = read_vocabulary(), read_vocabulary(alignment.PIECES)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(TEXTS))), pa.array(TEXTS, pa.string())], ["doc_id", "text"])
    got = [row for out in alignment._align(*files)(iter([batch])) for row in out.to_pylist()]
    tools = alignment._vocabularies(*files)
    for row, text in zip(got, TEXTS, strict=True):
        groups = _aligned(text or "", *tools)
        links = Counter((a, b) for own in groups for a in own[0] for b in own[1])
        assert row["groups"] == ";".join("|".join(",".join(map(str, side)) for side in own) for own in groups)
        assert (row["n_groups"], row["n_links"]) == (len(groups), sum(links.values()))
        pairs = zip(np.frombuffer(row["pairs"], np.int64).tolist(), np.frombuffer(row["times"], np.uint32).tolist(), strict=True)
        assert {(p >> alignment.ID_BITS, p & (1 << alignment.ID_BITS) - 1): n for p, n in pairs} == links


def test_link_scores_count_documents(spark, texts):
    files = read_vocabulary(), read_vocabulary(alignment.PIECES)
    tools = alignment._vocabularies(*files)
    links = [(r.doc_id, [(a, b) for own in _aligned(r.text or "", *tools) for a in own[0] for b in own[1]]) for r in texts.collect()]
    count = Counter(pair for _, own in links for pair in set(own))
    top = defaultdict(int)
    for (a, _), n in count.items():
        top[a] = max(top[a], n)
    want = Counter((doc_id, sum(count[p] == top[p[0]] for p in own), sum(count[p] for p in own)) for doc_id, own in links)
    got = alignment.score_links(alignment.align_tokens(texts, *files)).select("doc_id", "n_best", "count_sum")
    assert Counter(map(tuple, got.collect())) == want
    assert alignment.score_links(alignment.align_tokens(texts.limit(0), *files)).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), max_size=60))
def test_perfect_slots_have_no_gaps_and_no_collisions(keys):
    slots, n = prefix_trie.perfect_slots(*[np.array([k[i] for k in keys], np.uint64) for i in (0, 1)])
    assert sorted(set(slots.tolist())) == list(range(n)) and n == len(set(keys))
    assert len(set(zip(keys, slots.tolist(), strict=True))) == n


def _trie(chats):
    """Nodes of the trie of ``chats``: conversation id -> list of (role, text)."""
    members = defaultdict(list)
    for c, turns in sorted(chats.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    nodes = {}
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        inner = {p[:-1] for p in below if p}
        saved = sum((len(members[p]) - 1) * len(re.findall(prefix_trie.WORD, p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in ids if len(chats[c]) == len(prefix))
        nodes[ids[0], len(prefix)] = (members[prefix[:-1]][0] if prefix else None, len(ids), sum(p[:-1] == prefix for p in members if p),
                                      sum(p not in inner for p in below), saved, hashlib.sha256(ends.encode()).hexdigest() if ends else None)
    return nodes


def test_trie_equals_nested_prefixes(spark):
    # Made-up chats: a common opening, copies, a long one, one cut short, one without turns, missing values.
    opening = [("system", "be brief and kind"), ("user", "hello there")]
    chats = {c: opening + [("user", f"question {zlib.crc32(str(c).encode()) % 3}")] * (c % 4) for c in range(40)}
    chats |= {50: [], 51: opening[:1], 52: opening + [("user", "again")] * 200, 53: [("", ""), ("user", "")]}
    rows = [(c, None if d == 0 else d, role or None, text or None) for c, turns in chats.items() for d, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost")], "conv_id long, turn long, role string, text string").repartition(5)
    nodes, ends = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    got = nodes.join(prefix_trie.digest_ends(ends), prefix_trie.NODE, "left").collect()
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in got} == _trie(chats)
    assert len(got) == len(_trie(chats))


def test_trie_of_nothing(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == 0 and prefix_trie.digest_ends(ends.where(F.lit(True))).count() == 0
