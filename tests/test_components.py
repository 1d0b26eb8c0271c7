"""Connected components against a union-find."""

import random

from flowsentinel.operators.components import user_address_components


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = {(f"u{rnd.randrange(40)}", f"ip{rnd.randrange(30)}") for _ in range(60)}
    df = spark.createDataFrame(sorted(edges), "user_name string, client_ip string")
    got = {r.user_name: r.cluster_id for r in user_address_components(df).collect()}

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, a in edges:
        parent[find(("u", u))] = find(("a", a))
    groups = {}
    for u, _ in edges:
        groups.setdefault(find(("u", u)), set()).add(u)
    want = {u: min(g) for g in groups.values() for u in g}
    assert got == want


def test_long_chain_is_one_cluster(spark):
    edges = [(f"u{i:02}", f"ip{j}") for i in range(40) for j in (i, i + 1)]
    found = user_address_components(spark.createDataFrame(edges, "user_name string, client_ip string")).collect()
    assert len(found) == 40 and {r.cluster_id for r in found} == {"u00"}
