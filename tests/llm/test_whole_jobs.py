"""Jobs over stored tables, and the corpus pipeline, against plain versions."""

import hashlib
import os
import random
import re
import zlib

import pytest

import corpus_pipeline
from quarry.llm import chat, jobs, segment, urls
from quarry.session import read_table
from test_text_scans import plain_secrets


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def plain_terms(text, terms):
    """Terms with no letter or digit beside them, found by looking at every place."""
    text, found = text.lower(), set()
    for term in terms:
        for m in re.finditer(f"(?={re.escape(term)})", text):
            around = text[max(0, m.start() - 1):m.start()] + text[m.start() + len(term):][:1]
            if not any(c.isalnum() for c in around):
                found.add(term)
    return found


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest).group()
    path = re.match("[^?#]*", rest[len(host):]).group()
    low = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = [r for r in jobs.URL_RULES if ("." + low).endswith("." + r.host) and path.startswith(r.path)]
    if fits:
        rule = max(fits, key=lambda r: len(r.host + r.path))
        return low, path, rule.host + rule.path, rule.verdict
    soft = {t.removesuffix("s"): urls.SOFT_TERMS.get(t, urls.TOPIC_WEIGHT)
            for t in sorted(plain_terms(url or "", [*urls.SOFT_TERMS, *urls.TOPIC_TERMS]))}
    bad = (plain_terms(url or "", urls.STRICT_TERMS) or plain_terms(host, urls.TOPIC_TERMS)
           or sum(soft.values()) >= urls.SOFT_LIMIT or len(soft) >= urls.SOFT_SEVERAL)
    return low, path, None, "block" if bad else "allow"


def test_page_verdicts(spark, small):
    pages = {r.page_id: r.url for r in read_table(spark, small, "pages").select("page_id", "url").collect()}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.page_verdicts(spark, small).collect()}
    assert got == {i: plain_verdict(u) for i, u in pages.items()}


def test_document_secrets(spark, small):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small, "documents").select("doc_id", "text").collect()}
    got = jobs.document_secrets(spark, small).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        known = plain_secrets(texts[r.doc_id])
        kinds = [s.split(":")[0] for s in known.split(",")]
        assert r.base_sha256 == hashlib.sha256(known.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [kinds.count(k) for k in ("assign", "access", "hex")]
        assert set(known.split(",")) - {""} <= set(r.spans.split(","))


def test_held_out_quality(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    got = jobs.document_quality(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    right = [r.predicted == labels[r.doc_id] for r in got if r.held_out and labels.get(r.doc_id) is not None]
    assert len(right) > 30 and sum(right) / len(right) >= 0.9


def plain_pairs(chosen, rejected):
    """Prompt and completions of each pair as whole strings, with the texts that a model learns from."""
    def turns(rows, conv):
        at = {}
        for i, turn, role, text in rows:
            if i == conv:
                at.setdefault(turn, set()).add((role or "", text or ""))
        return [(t, sorted(at[t])) for t in sorted(at)]

    out = {}
    shown = lambda part: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, said in part for role, text in said)
    for conv in {r[0] for r in chosen} & {r[0] for r in rejected}:
        good, bad = turns(chosen, conv), turns(rejected, conv)
        n = 0
        while n < min(len(good), len(bad)) and good[n] == bad[n]:
            n += 1
        if good != bad:
            learnt = lambda part: shown([t for t in part if all(role == "assistant" for role, _ in t[1])])
            out[conv] = (shown(good[:n]), shown(good[n:]), shown(bad[n:]), learnt(good[n:]), learnt(bad[n:]))
    return out


def test_preference_pairs_equal_plain_rendering(spark):
    rnd = random.Random(5)  # the turns are made up for the test
    chosen, rejected = [], []
    for conv in range(120):
        rows = [(conv, t, rnd.choice(["user", "assistant", None]), rnd.choice(["yes", "no", "", None])) for t in range(rnd.randint(1, 6))]
        rows += rnd.choices(rows, k=rnd.randint(0, 2))
        chosen += rows
        rejected += [(*r[:3], "other") if rnd.random() < 0.15 else r for r in rows if rnd.random() < 0.95]
    kind = "conv_id long, turn long, role string, text string"
    found = {}
    for r in chat.preference_turns(spark.createDataFrame(chosen, kind), spark.createDataFrame(rejected, kind)).collect():
        found.setdefault(r.conv_id, []).append(r)
    joined = {}
    for conv, rows in found.items():
        rows.sort(key=lambda r: r.turn)
        text = lambda column, mask=None: "".join(r[column] or "" for r in rows if mask is None or r[mask])
        joined[conv] = (text("prompt"), text("chosen"), text("rejected"), text("chosen", "chosen_mask"),
                        text("rejected", "rejected_mask"))
    assert joined == plain_pairs(chosen, rejected) and len(joined) > 20


def test_whole_pipeline(spark, small):
    docs = {r.doc_id: r.text or "" for r in read_table(spark, small, "documents").collect()}
    low = {r.doc_id for r in read_table(spark, small, "labels").where("quality = 0").collect()}
    pieces = corpus_pipeline.run(spark, small)
    kept = {}
    for r in segment.decode(pieces, jobs.piece_model(), ["doc_id", "rank"]).collect():
        kept.setdefault(r.doc_id, set()).add(r.text)
    assert set(kept) < set(docs) and all(len(texts) == 1 for texts in kept.values())
    texts = [t for t, in kept.values()]
    assert len(set(texts)) == len(texts)  # no copies
    assert not any(plain_secrets(t) for t in texts)
    assert len(low & set(kept)) <= len(low) / 5
    assert all(t == docs[i] for i, (t,) in kept.items() if not plain_secrets(docs[i]) and len(t) == len(docs[i]))
