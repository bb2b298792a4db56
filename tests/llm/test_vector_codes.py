"""Vector codes against plain rounds of assignment and averaging."""

import hashlib
import math

import numpy as np

from quarry.llm import jobs, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors, parts, entries, rounds, scale=4096):
    """Codes, errors and codebooks for (id, vector) pairs in the order of their ids."""
    x = np.floor(np.array([v for _, v in vectors], float) * scale).astype(np.int64).reshape(len(vectors), parts, -1)
    first = list({i: k for k, (i, _) in reversed(list(enumerate(vectors)))}.items())
    books = x[[k for _, k in sorted(first)][:entries]].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distance = ((x[:, :, None] - books) ** 2).sum(axis=3)
        nearest = distance.argmin(axis=2)
        for p, e in np.ndindex(books.shape[:2]) if step < rounds else ():
            mine = x[nearest[:, p] == e, p]
            if len(mine):
                books[p, e] = [math.floor(s / len(mine)) for s in mine.sum(axis=0).tolist()]
    return nearest, distance.min(axis=2).sum(axis=1), books


def some_vectors(n=400, size=24):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, size))
    return [(i, [float(v) for v in np.float32(centres[i % 20] + rng.normal(size=size) * 0.4)]) for i in range(n)]


def test_bounds_change_no_assignment():
    x = np.floor(np.array([v for _, v in some_vectors()]) * 4096).astype(np.int64).reshape(400, 8, 3)
    known = np.zeros((400, 8, vector_codes.KNOWN), np.int64)
    history = x[:16].transpose(1, 0, 2)[None]
    scans = []
    for _ in range(8):
        scans.append(vector_codes.reassign(x, known, history))
        nearest = ((x[:, :, None] - history[-1]) ** 2).sum(axis=3).argmin(axis=2)
        assert (known[:, :, vector_codes.ENTRY] == nearest).all()
        moved = [[x[nearest[:, p] == e, p].mean(axis=0) if (nearest[:, p] == e).any() else history[-1, p, e]
                  for e in range(16)] for p in range(8)]
        history = np.concatenate([history, np.floor(moved).astype(np.int64)[None]])
    assert scans[0] == 3200 and scans[-1] < 800


def test_table_of_codes(spark, tmp_path):
    vectors = some_vectors()
    vectors += [(7, vectors[9][1]), (500, vectors[3][1]), (501, [0.0] * 24)]  # a repeated id, a repeated vector, zero
    vectors.sort()
    labels = [None if i % 11 == 0 else i % 5 for i in range(len(vectors))]
    odd = [(600, None, 1), (601, [float("nan")] * 24, 1), (602, [None] + [1.0] * 23, 1), (603, [], 1), (604, [1.0] * 8, 1),
           (605, [float("inf")] * 24, 1), (606, [1e30] * 24, 1)]
    rows = [(i, v, label, "clash") for (i, v), label in zip(vectors, labels)] + [(*o, "clash") for o in odd]
    spark.createDataFrame(rows, VECTORS).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(jobs.vector_code_table(spark, str(tmp_path)).collect(), key=lambda r: (r.vec_id, r.error))
    nearest, errors, books = plain_codes(vectors, 8, 16, 6)
    total = {label: sum(int(e) for e, m in zip(errors, labels) if m == label) for label in set(labels)}
    wanted = sorted((i, int(e), bytes(c.tolist()).hex(), total[m]) for (i, _), e, c, m in zip(vectors, errors, nearest, labels))
    assert [(r.vec_id, r.error, r.code, r.label_error) for r in got] == wanted
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(None, [1.0, 2.0], 1, ""), (4, [3.0, 4.0], 1, ""), (2, [5.0, 6.0], 1, "")], VECTORS)
    codes, books = vector_codes.encode_vectors(few, parts=2, entries=16, scale=1)
    assert books.tolist() == [[[5], [3], [1]], [[6], [4], [2]]]
    assert {r.id: (bytes(r.code), r.error) for r in codes.collect()} == {2: (b"\0\0", 0), 4: (b"\1\1", 0), None: (b"\2\2", 0)}
    codes, books = vector_codes.encode_vectors(few.limit(0))
    assert codes.count() == 0 and books.size == 0
