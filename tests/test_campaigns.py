"""Campaign clustering against all-pairs Jaccard and a plain union-find."""

import random

from honeyflow.functions.graph import _contract, connected_components
from honeyflow.operators.campaigns import campaign_clusters, similar_pairs


def _jaccard(x, y):
    return len(x & y) / len(x | y)


def _random_sets(seed, n):
    rng = random.Random(seed)
    base = [set(rng.sample(range(1, 60), rng.randint(1, 12))) for _ in range(6)]
    sets = []
    for _ in range(n):
        s = set(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            (s.add if rng.random() < 0.5 else s.discard)(rng.randint(1, 60))
        sets.append(s or {22})
    sets += [{22, 9000 + i} for i in range(15)]  # a popular port with distinct partners
    sets += [{22}, {22}]  # identical sets
    return sets


def test_similar_pairs_all_pairs(spark):
    sets = _random_sets(11, 60)
    uniq = sorted({tuple(sorted(s)) for s in sets})
    df = spark.createDataFrame([(f"s{i:03d}", list(p)) for i, p in enumerate(uniq)], "id string, ports array<int>")
    for t in (0.3, 0.5, 0.8):
        got = {(r.a, r.b) for r in similar_pairs(df, t).collect()}
        expected = {(f"s{i:03d}", f"s{j:03d}") for i in range(len(uniq)) for j in range(i + 1, len(uniq))
                    if _jaccard(set(uniq[i]), set(uniq[j])) >= t}
        assert got == expected


def test_campaigns_match_union_find(spark):
    sets = _random_sets(4, 50)
    attackers = [(f"203.0.113.{i}", sorted(s)) for i, s in enumerate(sets)]  # made-up addresses
    df = spark.createDataFrame(attackers, "src_ip string, ports array<int>")
    got = {r.src_ip: (r.campaign, r.size) for r in campaign_clusters(df, 0.5).collect()}
    parent = {ip: ip for ip, _ in attackers}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for ip1, p1 in attackers:
        for ip2, p2 in attackers:
            if ip1 < ip2 and _jaccard(set(p1), set(p2)) >= 0.5:
                r1, r2 = find(ip1), find(ip2)
                if r1 != r2:
                    parent[max(r1, r2)] = min(r1, r2)
    members = {}
    for ip, _ in attackers:
        members.setdefault(find(ip), []).append(ip)
    expected = {ip: (min(m), len(m)) for m in members.values() for ip in m}
    assert got == expected


def test_long_chain_is_one_campaign(spark):
    chain = [(f"198.51.{i // 250}.{i % 250:03d}", [i, i + 1, i + 2]) for i in range(300)]  # made-up addresses
    df = spark.createDataFrame(chain, "src_ip string, ports array<int>")
    got = campaign_clusters(df, 0.5).collect()
    assert len(got) == 300
    assert {(r.campaign, r.size) for r in got} == {("198.51.0.000", 300)}


def test_components_ignore_self_links_repeats_and_nulls(spark):
    links = spark.createDataFrame([(1, 1), (2, 3), (3, 2), (2, 3), (None, 4), (9, 8), (8, 3)], "a long, b long")
    got = {(r.id, r.label) for r in connected_components(links).collect()}
    assert got == {(2, 2), (3, 2), (8, 2), (9, 2)}
    assert connected_components(links.limit(0)).count() == 0


def test_no_round_broadcasts_the_graph(spark, capsys):
    links = spark.createDataFrame([(2, 1), (3, 2), (9, 8)], "a long, b long")
    _contract(links).explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
