"""Corpus operators on whole texts against plain Python, with made-up rows."""

import random
import re

import xxhash

from honeyflow.llm import repeats
from honeyflow.llm.decontaminate import drop_contaminated, find_passages, measure_contamination
from honeyflow.llm.personal_data import find_personal_data
from honeyflow.llm.repeats import remove_repeats
from honeyflow.llm.text import document_key

SYLLABLES = ["the ", "on", "er", "ti ", "a", "of ", "é", "\n"]


def _text(rng, n):
    return "".join(rng.choice(SYLLABLES) for _ in range(n))


def _repeats(docs, length=100):
    seen, out = set(), {}
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            part = data[at:at + length]
            if part in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(part)
        kept = bytes(c for c, x in zip(data, gone, strict=True) if not x)
        out[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), kept)
    return out


def test_repeats_match_a_scan_of_all_strings(docs):
    rng = random.Random(3)
    shared = [_text(rng, 60) for _ in range(4)]
    looped = ["a" * 2300, "ab " * 300]  # equal strings within one document
    rows = [(k, _text(rng, rng.randint(0, 200)) + rng.choice(shared + looped)[rng.randint(0, 9):] + rng.choice(shared)) for k in range(60)]
    rows += [(100, ""), (101, None), (102, "x" * 100), (103, "x" * 100), (104, "x" * 99)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs(rows).repartition(4)).collect()}
    assert got == _repeats(rows)


def test_repeats_in_groups_cut_into_tiles(docs, monkeypatch):
    monkeypatch.setattr(repeats, "TILE", 4)
    rng = random.Random(12)
    shared = _text(rng, 90)
    rows = [(k, _text(rng, 80) + shared + _text(rng, 80)) for k in range(60)]  # each with other text around the passage
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs(rows).repartition(4)).collect()}
    assert got == _repeats(rows)


def test_repeats_join_rows_of_one_document(docs):
    got = {r.doc_id: (r.n_bytes, r.n_removed) for r in remove_repeats(docs([(1, "ab"), (1, "c"), (None, "d")])).collect()}
    assert got == {1: (4, 0), None: (1, 0)}
    assert remove_repeats(docs([])).count() == 0


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - 2**64 if value >= 2**63 else value


def test_passages_of_the_benchmark(spark, docs):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    bench = spark.createDataFrame([(1, item), (10, "Two words"), (2, None), (3, "--")], "item_id long, text string")
    words = item.lower().split()
    rows = [(1, "x y " + ", ".join(words[1:11]) + " z"), (2, "two\nWORDS two words"), (3, " ".join(words[:9])), (4, None), (5, ""),
            (6, item + " " + item), (6, item + " " + item)]
    found = measure_contamination(docs(rows), bench)
    got = {(r.doc_id, r.n_hit, tuple(r.item_ids)) for r in docs(rows).withColumn("doc_key", document_key()).join(found, "doc_key").collect()}
    assert got == {(1, 10, (1,)), (2, 4, (10,)), (6, 24, (1,))}
    assert sorted(r.doc_id for r in drop_contaminated(docs(rows), bench).collect()) == [3, 4, 5]
    assert find_passages(docs(rows), bench.limit(0)).count() == 0


def test_passages_of_long_documents_match_a_scan(spark, docs):
    rng = random.Random(2)
    long = [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(5000)]
    starts = [*range(980, 1010, 7), 0, 1995, 3000, 3010, 4988]  # around the cuts and at both ends
    items = [long[s:s + 12] for s in starts] + [["a1", "b2"], ["c3"]]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    hit, found = set(), set()
    for i, item in enumerate(items):
        n = min(10, len(item))
        windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)}
        for at in range(len(long) - n + 1):
            if tuple(long[at:at + n]) in windows:
                hit |= set(range(at, at + n))
                found.add(i)
    row = measure_contamination(docs([(1, " ".join(long))]), bench).first()
    assert (row.n_hit, set(row.item_ids)) == (len(hit), found)
    assert [k for s in row.spans for k in range(s.first, s.end)] == sorted(hit)


def _forms(text):
    found = [(m.start(), 1, m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 2, m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0:
            found.append((m.start(), 3, m.end(), "card"))
    found += [(m.start(), 4, m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def test_personal_data_by_form(docs):
    rng = random.Random(2)
    parts = ["a@b.c", "_x@d.e", ".f", "@", "1.2.3.4", "300.1.1.1", "4111 1111-1111 1111", "+1 (555) 010-9999", " ", "é", "0", "x", "\n", "+", "-", "𝄞"]  # made up
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))) for i in range(300)] + [(900, None), (901, "7" * 30_000), (902, "a." * 20_000)]
    got = {r.doc_key: [tuple(s) for s in r.spans if s.kind != "other"] for r in find_personal_data(docs(rows)).collect()}
    for r in docs(rows).select("text", document_key().alias("k")).collect():
        assert got.get(r.k, []) == _forms(r.text or ""), r.text


def test_personal_data_by_context(docs):
    # Made-up identifiers: five known addresses teach the words before them.
    rows = [(i, f"so please write to user{i}@mail.example or call") for i in range(5)] + [(9, "so please write to desk#77 or call"), (10, "see version 2 here")]
    spans = {r.doc_key: r.spans for r in find_personal_data(docs(rows)).collect()}
    keys = {r.doc_id: r.k for r in docs(rows).select("doc_id", document_key().alias("k")).collect()}
    assert [tuple(s) for s in spans[keys[9]]] == [(19, 5, 26, "other")]
    assert keys[10] not in spans


def test_personal_data_after_other_numbers(docs):
    # Made-up identifiers: a number among the two words before, and one written in groups.
    rows = [(i, f"invoice {i} account user{i}@mail.example") for i in range(5)] + [(8, "invoice 12 account K-778 is due"), (9, "invoice 12 account 555 123 4567 is due")]
    spans = {r.doc_key: [tuple(s) for s in r.spans] for r in find_personal_data(docs(rows)).collect()}
    keys = {r.doc_id: r.k for r in docs(rows).select("doc_id", document_key().alias("k")).collect()}
    assert spans[keys[8]] == [(19, 5, 24, "other")] and spans[keys[9]] == [(19, 5, 31, "other")]


def test_discovered_identifiers_teach_new_patterns(docs):
    # Made-up identifiers: tickets follow "write to" like known addresses, and then show what "ticket ref" announces.
    rows = [(i, f"please write to user{i}@mail.example today") for i in range(60)]
    rows += [(100 + i, f"please write to T-{i} today, " + "far from here " * 20 + f"on ticket ref T-{i}") for i in range(9)]
    rows += [(200, 'on ticket ref "Z-99".'), (201, "see version 2 here"), (202, None), (203, "")]
    spans = {r.doc_key: [tuple(s) for s in r.spans] for r in find_personal_data(docs(rows)).collect()}
    keys = {r.doc_id: r.k for r in docs(rows).select("doc_id", document_key().alias("k")).collect()}
    assert spans[keys[200]] == [(15, 5, 19, "other")]
    assert len(spans[keys[100]]) == 2
    assert not {keys[i] for i in (201, 202, 203)} & set(spans)


def test_keys_after_the_same_words(docs):
    # Made-up keys: long hexadecimal ones show what "token =" announces; one alone among other words stays.
    rows = [(i, f'a token = "{i:040x}" b') for i in range(1, 9)] + [(20, "my token = hunter2 b"), (21, f"commit {77:040x}")]
    spans = {r.doc_key: [tuple(s) for s in r.spans] for r in find_personal_data(docs(rows)).collect()}
    keys = {r.doc_id: r.k for r in docs(rows).select("doc_id", document_key().alias("k")).collect()}
    assert spans[keys[1]] == [(11, 5, 51, "other")] and spans[keys[20]] == [(11, 5, 18, "other")]
    assert keys[21] not in spans


def test_personal_data_in_no_documents(docs, spark):
    assert find_personal_data(docs([(1, "x")]).limit(0)).count() == 0
