"""Edit wars against a plain walk over every post's versions."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from conftest import rows
from quarry import jobs
from quarry.operators import scan
from quarry.plans import history


def plain_wars(events, least=3):
    """``events``: id, type, post, time, user, text."""
    posts = {}
    for i, kind, post, time, user, text in {e[0]: e for e in events}.values():
        if post is not None and 1 <= kind <= 9:
            posts.setdefault((post, ("title", "body", "tags")[(kind - 1) % 3]), []).append((time, i, kind, user, text))
    out = []
    for (post, field), versions in posts.items():
        versions.sort(key=lambda v: v[:2])
        undid, n = Counter(), 0
        for k, (_, _, kind, user, text) in enumerate(versions):
            if kind >= 7 and k:
                same = next((j for j in range(k - 1, -1, -1) if versions[j][4] == text), k - 2)
                others = {v[3] for v in versions[max(same + 1, 0):k]} - {None, user} if user is not None else set()
                n += bool(others)
                undid.update((user, o) for o in others)
        if n >= least:
            for a, b in {tuple(sorted(p)) for p in undid}:
                out.append((post, field, n, a, b, undid[a, b], undid[b, a]))
    return sorted(out)


EVENTS = "id long, post_history_type_id short, post_id long, creation_date timestamp_ntz, user_id long, text string"


@pytest.mark.parametrize("chunk", [scan.CHUNK, 4])
def test_wars_of_any_length(spark, monkeypatch, chunk):
    monkeypatch.setattr(scan.prefix_max, "__defaults__", (chunk,))
    rnd = random.Random(4)
    events = []
    for i in range(3000):
        post = 1 if i % 3 == 0 else rnd.choice([None, 2, 3, 4, 5, 6, 7, 8])
        text = rnd.choice([None, "a", "a ", "b", f"text {rnd.randint(0, 40)}"])
        time = datetime(2020, 1, 1) + timedelta(hours=rnd.randint(0, 4000))
        events.append((i, rnd.choice([2, 5, 8, 8, 7, 9, 4, 1, 10]), post, time, rnd.choice([None, *range(12)]), text))
    df = spark.createDataFrame(events + events[:50], EVENTS).repartition(5)
    wanted = plain_wars(events)
    assert len(wanted) > 100 and sorted(rows(history.edit_wars(df))) == wanted
    assert history.edit_wars(df.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_wars_in_the_stored_history(spark, data_root, size):
    folder = os.path.join(data_root, size)
    if not os.path.exists(folder):
        pytest.skip("no such tables")
    df = spark.read.parquet(f"{folder}/edit_history.parquet")
    events = rows(df.select("id", "post_history_type_id", "post_id", "creation_date", "user_id", "text"))
    assert sorted(rows(jobs.edit_wars(spark, folder))) == plain_wars(events)
