"""Near-duplicate and neighbour operators against brute force over small tables."""

import numpy as np
import pytest
import xxhash

from quarry.llm import embedding_dedup, neighbours, simhash
from quarry.llm.blocks import compare_cells

VECTORS = "vec_id long, embedding array<float>, label int, links string, id string"


def groups(n, linked):
    label = list(range(n))
    for _ in range(n):
        for i, j in linked:
            label[i] = label[j] = min(label[i], label[j])
    return label


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    rows = []
    for i in range(240):
        x = centres[i % 12] + rng.normal(size=24) * rng.choice([0.05, 0.15, 0.3])
        rows.append((i, [float(v) for v in np.float32(x)], i % 12 % 3, "clash", None))
    rows += [(240 + i, rows[5][1], rows[5][2], None, None) for i in range(6)]  # exact copies
    rows += [(250, rows[5][1], None, "", ""), (251, None, 1, "", ""), (252, [0.0] * 24, 1, "", ""),
             (253, [float("nan")] + [1.0] * 23, 1, "", ""), (254, [None] + [1.0] * 23, 1, "", ""),
             (255, [], 1, "", ""), (256, [1.0, 2.0], 1, "", ""), (257, [2.0, 4.0], 1, "", "")]
    return rows


def usable(row):
    v = row[1]
    return bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)


def test_embedding_links_and_groups(spark, vectors):
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(vectors, VECTORS), cosine=0.93).collect()}
    assert len(got) == len(vectors)
    linked = []
    for i, a in enumerate(vectors):
        for j, b in enumerate(vectors[:i]):
            if usable(a) and usable(b) and a[2] is not None and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1]), np.array(b[1])
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                    linked.append((i, j))
    assert len(linked) > 300
    wanted = np.bincount(np.array(linked).ravel(), minlength=len(vectors))
    found = np.array([got[r[0]].n_links for r in vectors])
    assert (found <= wanted).all() and found.sum() >= 0.98 * wanted.sum()
    component = groups(len(vectors), linked)
    assert np.mean([got[r[0]].component_id == vectors[c][0] for r, c in zip(vectors, component)]) > 0.98
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())
    assert all(got[i].n_links == 0 and got[i].kept for i in range(250, 256))


def test_embedding_empty_table(spark):
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_hashing_recall_at_the_threshold():
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(2, 3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.93 * x + np.sqrt(1 - 0.93 ** 2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    a, b = (embedding_dedup.buckets(v, 6, 3, 7).reshape(-1, 6, 3) for v in (x, y))
    met = ((a[:, :, :1] == b).any(2) | (b[:, :, :1] == a).any(2)).any(1)
    assert met.mean() > 0.99


def test_nearest_rows_are_exact(spark, vectors):
    df = spark.createDataFrame(vectors, VECTORS)
    got = {}
    for r in neighbours.nearest(df, df.vec_id % 7 == 0, k=5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    good = [r for r in vectors if usable(r)]
    assert set(got) == {r[0] for r in good if r[0] % 7 == 0}
    for query, found in got.items():
        x = np.array(next(r[1] for r in good if r[0] == query))
        near = sorted((float(np.sqrt(((x - np.array(r[1])) ** 2).sum())), r[0])
                      for r in good if r[0] != query and len(r[1]) == len(x))[:5]
        assert [f[1] for f in sorted(found)] == [n[1] for n in near]
        assert np.allclose([f[2] for f in sorted(found)], [n[0] for n in near], rtol=1e-12)


def test_repeated_ids_take_one_place(spark, vectors):
    rows = [r for r in vectors if usable(r) and len(r[1]) == 24]
    once = spark.createDataFrame(rows, VECTORS)
    wanted = sorted(neighbours.nearest(once, once.vec_id % 7 == 0, k=5).collect())
    again = spark.createDataFrame(rows * 3, VECTORS)
    assert sorted(neighbours.nearest(again, again.vec_id % 7 == 0, k=5).collect()) == wanted
    mixed = rows + [(r[0], rows[(i * 5 + 1) % len(rows)][1], *r[2:]) for i, r in enumerate(rows)]  # two vectors an id
    df = spark.createDataFrame(mixed, VECTORS)
    got = {}
    for r in sorted(neighbours.nearest(df, df.vec_id % 7 == 0, k=5).collect()):
        got.setdefault(r.query_id, []).append(r.vec_id)
    ids, x = np.array([r[0] for r in mixed]), np.array([r[1] for r in mixed])
    for query, found in got.items():
        distance = np.sqrt(((x[ids == query][:, None] - x) ** 2).sum(axis=2)).min(axis=0)
        near = sorted((distance[ids == other].min(), other) for other in set(ids.tolist()) - {query})
        assert found == [n[1] for n in near[:5]]


def test_distance_bounds_hold():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(30, 40)) * 5, rng.normal(size=(50, 40))
    low, high = neighbours.bounds(neighbours.quantised(x), neighbours.quantised(y))
    exact = np.linalg.norm(x[:, None] - y, axis=2)
    assert (low <= exact).all() and (exact <= high).all() and (high - low).mean() < 0.02 * exact.mean()


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "One", "one\u00a0two Three", "\x1cA\x85b  c\td"]
    for _ in range(25):
        base = list(rng.choice(words, 300))
        for _ in range(4):
            texts.append(" ".join(base))
            base[int(rng.integers(300))] = "changed"
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint & (1 << 64) - 1 for i in range(len(texts))] == prints
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert len({i for i, _ in linked}) > 20
    assert [got[i].component_id for i in range(len(texts))] == groups(len(texts), linked)


def test_simhash_tiles_lose_no_pair(spark):
    rng = np.random.default_rng(9)
    prints = [int(v) for v in rng.integers(-2 ** 63, 2 ** 63, 60)]
    prints += [p ^ (1 << int(a)) ^ (1 << int(b)) if b < 63 else p ^ 1
               for p, a, b in zip(prints, rng.integers(0, 63, 60), rng.integers(0, 64, 60))]
    df = spark.createDataFrame(list(enumerate(dict.fromkeys(prints))), "id long, fingerprint long")
    tiles = simhash._tiles(df, 2)
    for block in (4096, 2):  # the second cuts every tile into pieces
        found = compare_cells(tiles, "id", simhash._near(2), simhash.StructType(
            [simhash.StructField("u", simhash.LongType()), simhash.StructField("v", simhash.LongType())]),
            block=block, slice_rows=2 * block)
        assert len({r.u for r in found.collect()} | {r.v for r in found.collect()}) >= 118


def test_one_row_stays_of_each_group(spark):
    df = spark.createDataFrame([(3, "a b c"), (1, "a b c"), (2, "x y z"), (4, None), (5, "")],
                               "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.one_per_group(df).collect()) == [1, 2, 4]
    assert simhash.one_per_group(df.limit(0)).count() == 0


def test_one_row_stays_where_ids_are_missing_or_repeated(spark):
    rows = [(None, "only here"), (None, "twice without id"), (None, "twice without id"), (7, "delivered again"),
            (7, "delivered again"), (7, "another text"), (None, "with and without"), (9, "with and without"),
            (8, "with and without")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, simhash.one_per_group(df).collect()), key=str) == sorted([
        (None, "only here"), (None, "twice without id"), (7, "delivered again"), (7, "another text"),
        (8, "with and without")], key=str)


def test_repeated_ids_have_links_of_their_own(spark):
    one, two = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(1, one), (1, two), (2, one), (3, [0.999, 0.01, 0.0]), (5, two), (0, [0.0, 0.0, 1.0])]
    df = spark.createDataFrame([(i, v, 1, "", "") for i, v in rows], VECTORS)
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(df).collect())
    assert got == [(0, 0, 0), (1, 1, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (5, 1, 1)]


def test_clashing_column_stays(spark):
    df = spark.createDataFrame([(1, "a b c", "x"), (2, "a b c", "y"), (3, "d", "z")], "doc_id long, text string, _row string")
    assert sorted(map(tuple, simhash.one_per_group(df).collect())) == [(1, "a b c", "x"), (3, "d", "z")]
