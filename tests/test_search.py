"""Search over posts against a plain score of every post."""

import unicodedata
from collections import Counter
from math import log

from quarry import jobs
from quarry.plans import search
from quarry.session import new_dir


def words(text):
    out, inside = [], text or ""
    while "<" in inside and ">" in inside[inside.index("<"):]:
        a = inside.index("<")
        inside = inside[:a] + " " + inside[inside.index(">", a) + 1:]
    for c in inside.lower():
        out.append(c if unicodedata.category(c)[0] in "LMN" else " ")
    return "".join(out).split()


def plain_search(posts, query, k):
    docs = {i: Counter(words(t) + words(b)) for i, kind, t, b in posts if kind in (1, 2)}
    n, average = len(docs), sum(sum(c.values()) for c in docs.values()) / len(docs)
    scores = {}
    for i, c in docs.items():
        for w in set(words(query)) & set(c):
            held, f = sum(w in d for d in docs.values()), c[w]
            scores[i] = scores.get(i, 0) + log(1 + (n - held + 0.5) / (held + 0.5)) * 2.2 * f / (
                f + 1.2 * (0.25 + 0.75 * sum(c.values()) / average))
    return sorted(((round(s, 6), i) for i, s in scores.items()), key=lambda s: (-s[0], s[1]))[:k]


def test_search_ranks_posts(spark, sf01):
    posts = [tuple(r) for r in spark.read.parquet(f"{sf01}/posts.parquet").select("id", "post_type_id", "title", "body").collect()]
    some = Counter(w for p in posts[:200] for w in words(p[3]))
    query = " ".join(w for w, _ in some.most_common(60)[::20]) + " SLOW index"
    for asked in (query, "slow index scan"):
        got = jobs.post_search(spark, sf01, asked).collect()
        wanted = plain_search(posts, asked, 20)
        assert [r.place for r in got] == list(range(1, len(wanted) + 1))
        assert all(abs(r.score - s) < 2e-6 for r, (s, _) in zip(got, wanted))
        assert len({r.post_id for r in got} & {i for _, i in wanted}) >= len(wanted) - 1  # the last may tie after rounding


def test_search_in_nothing(spark):
    index = new_dir(spark, "index")
    search.write_word_index(spark.createDataFrame([], "id long, post_type_id short, title string, body string"), index)
    assert search.search(spark, index, "anything").count() == 0 and search.search(spark, index, "").count() == 0
