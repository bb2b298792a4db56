"""Ranked search against a plain score of every document."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np

from quarry.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_ranking(items, docs, k):
    counted = [(i, Counter(words(t)), len(words(t))) for i, t in docs if words(t)]
    n_docs, n_words = len(counted), sum(n for _, _, n in counted)
    holding = Counter(w for _, c, _ in counted for w in c)
    out = {}
    for item in {i for i, _ in items}:
        wanted = {w for i, t in items if i == item for w in words(t)}
        best = {}
        for doc, c, n in counted:
            m = 10 + 90 * n * n_docs // n_words
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in wanted if w in c)
            if score > 0 and doc is not None:
                best[doc] = max(score, best.get(doc, 0))
        out |= {(item, r): found for r, found in enumerate(sorted(best.items(), key=lambda f: (-f[1], f[0]))[:k], 1)}
    return out


def tables():
    rnd = random.Random(6)
    names = [f"w{int(200 * rnd.random() ** 3)}" for _ in range(4000)]
    text = lambda n: " ".join(rnd.choice(names) for _ in range(n))
    docs = [(i, text(rnd.randint(1, 60))) for i in range(700)]
    docs += [(700 + i, docs[5][1]) for i in range(20)]  # ties
    docs += [(3, docs[8][1]), (None, docs[9][1]), (800, None), (801, ""), (802, " -!"), (803, "É w1 W2_w3"),
             (804, text(30_000))]
    items = [(i, text(rnd.randint(1, 90))) for i in range(30)]
    items += [(5, "w150 w151"), (None, docs[5][1]), (90, None), (91, "?"), (92, "nowhere"), (93, docs[5][1].upper())]
    return items, docs


def test_ranking_equals_plain_scores(spark, monkeypatch):
    items, docs = tables()
    texts = spark.createDataFrame([(i, t, 0, "clash") for i, t in docs], "doc_id long, text string, rank int, item string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    wanted = plain_ranking(items, docs, 10)
    assert len(wanted) > 300
    for at_once in (4096, 7):  # the second takes the items in blocks
        monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", at_once)
        got = ranked_search.best_documents(asked, texts.repartition(6)).collect()
        assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == wanted and len(got) == len(wanted)


def test_few_documents_are_scored():
    rng = np.random.default_rng(2)
    starts, gains = np.arange(0, 5001, 5), rng.integers(1, 1000, 5000)
    terms = np.concatenate([rng.choice(40, 5, replace=False) for _ in range(1000)])
    postings = ranked_search.Postings(np.arange(1000), starts, terms, gains * (terms + 1), 40)
    best = ranked_search.Best(10)
    scored = ranked_search.rank_groups(postings, np.arange(40), best)
    exact = (gains * (terms + 1)).reshape(1000, 5).sum(axis=1)
    assert best.ids.tolist() == np.lexsort((np.arange(1000), -exact))[:10].tolist() and scored < 600


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(items.limit(0), docs).count() == 0
    assert ranked_search.best_documents(items, docs.limit(0)).count() == 0
