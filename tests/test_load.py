"""The load chain on small made-up archives."""

from datetime import datetime

import pytest

from quarry import schema as S
from quarry.session import compiled_rows, path_exists
from quarry.sources.typed_load import MalformedXml

LINES = "path string, line_no long, line string"


def archive(answers=5, votes='<row Id="1" PostId="1" VoteTypeId="2" CreationDate="2020-01-01" />'):
    """One topic question with two tags and a few answers, as text per file."""
    posts = ['<row Id="1" PostTypeId="1" CreationDate="2020-01-01T00:00:00" AcceptedAnswerId="2" OwnerUserId="99" '
             'Tags="|postgresql|index|" Score="1" />']
    posts += [f'<row Id="{i}" PostTypeId="2" ParentId="1" CreationDate="2020-01-01T0{i}:00:00" Score="-1" OwnerUserId="1" />'
              for i in range(2, 2 + answers)]
    content = {"Users.xml": ['<row Id="1" Reputation="10" DisplayName="Ann" CreationDate="2019-01-01" />'],
               "Posts.xml": posts, "Votes.xml": [votes]}
    return {spec.file: "\n".join(["<rows>", *content.get(spec.file, []), "</rows>"]) for spec in S.TABLES.values()}


def lines_of(spark, files):
    return spark.createDataFrame([(f"a/{name}", i, line) for name, text in files.items()
                                  for i, line in enumerate(text.split("\n"), 1)], LINES)


def test_delays_ignore_the_session_time_zone(spark):
    from quarry.functions.measures import hours_between

    # New York moved its clocks forward between these two times.
    df = spark.createDataFrame([(datetime(2020, 3, 8, 0, 30), datetime(2020, 3, 8, 2, 30))],
                               "a timestamp_ntz, b timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(hours_between(df.a, df.b), hours_between(df.b, df.a)).first() == (2.0, -2.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_answerer_rank_solves_its_equation(spark, sf01):
    import numpy as np

    from quarry import jobs

    got = {r.user_id: (r.answers, r["rank"]) for r in jobs.answerer_rank(spark, sf01).collect()}
    posts, users = (spark.read.parquet(f"{sf01}/{n}.parquet") for n in ("posts", "users"))
    known = {r.id for r in users.select("id").collect()}
    asked = {r.id: r.owner_user_id for r in posts.where("post_type_id = 1").select("id", "owner_user_id").collect()}
    links = [(asked.get(r.parent_id), r.owner_user_id) for r in posts.where("post_type_id = 2").collect()]
    links = [(a, b) for a, b in links if a in known and b in known and a != b]
    people = sorted({u for link in links for u in link})
    place = {u: i for i, u in enumerate(people)}
    flow = np.zeros((len(people), len(people)))
    for a, b in links:
        flow[place[b], place[a]] += 1
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / len(people))
    exact = np.linalg.solve(np.eye(len(people)) - 0.85 * flow, np.full(len(people), 0.15 / len(people)))
    assert sorted(got) == people
    assert np.allclose([got[u][1] for u in people], exact, rtol=1e-4)
    assert sum(a for a, _ in got.values()) == len(links)


def test_compiled_rows_gives_the_setting_back(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key, None)
    with pytest.raises(KeyError), compiled_rows(spark):
        assert spark.conf.get(key) == "8000"
        raise KeyError
    assert spark.conf.get(key, None) == before
