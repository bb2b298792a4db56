"""Connected components against union-find on generated graphs."""

import random

from quarry.operators.components import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: min(y for y in parent if find(y) == find(x)) for x in parent}


def test_long_chain_and_random_graph(spark):
    rnd = random.Random(7)
    ids = rnd.sample(range(1, 10_000), 300)
    chain = list(zip(ids[:200], ids[1:200]))
    other = [(rnd.choice(ids[200:]), rnd.choice(ids[200:])) for _ in range(80)]
    edges = chain + other + [(5, 5)] + [(b, a) for a, b in chain[:10]]
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)
