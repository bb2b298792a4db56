"""Mixing, segmentation and preference formatting on small invented rows."""

import hashlib
import math
import os

import numpy as np
import pytest

import corpus_pipeline
from quarry.llm import chat, jobs, mixing, segment


def water_fill(budget, room, weight):
    """Shares of children: proportional to weight, with what one cannot use going to the others."""
    share, open_ = dict.fromkeys(room, 0.0), {k for k in room if weight[k] > 0}
    while open_ and budget > 1e-9:
        each = budget / sum(weight[k] for k in open_)
        full = {k for k in open_ if room[k] - share[k] <= each * weight[k]}
        for k in full or open_:
            step = room[k] - share[k] if full else each * weight[k]
            share[k] += step
            budget -= step
        open_ -= full
        if not full:
            break
    return share


@pytest.mark.parametrize("share, epochs", [(0.3, 1), (0.7, 1), (1.5, 4), (9.0, 2)])
def test_budgets_follow_the_tree(spark, share, epochs):
    rng = np.random.default_rng(6)
    rows, doc = [], 0
    for lang, source, n in [("en", "a", 300), ("en", "b", 40), ("de", "a", 30), ("de", None, 5), (None, "c", 100)]:
        for _ in range(n):
            rows.append((doc, "w " * int(rng.integers(1, 30)), lang, source, 0))
            doc += 1
    rows += [(doc, None, "en", "a", 0), (doc + 1, "", None, "c", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch int")
    weights = {("en",): 1.0, ("de",): 3.0, ("en", "b"): 2.0}
    got = mixing.mix(df, {"lang": df.lang, "source": df.source}, weights, share, epochs).collect()
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    leaves = {}
    for r in rows:
        leaves[r[2], r[3]] = leaves.get((r[2], r[3]), 0) + size[r[0]]
    total = sum(leaves.values())
    langs = {k[0]: sum(v for j, v in leaves.items() if j[0] == k[0]) * epochs for k in leaves}
    top = water_fill(min(share, epochs) * total, langs, {k: weights.get((k,), 1.0) for k in langs})
    for lang in langs:
        under = {k: v * epochs for k, v in leaves.items() if k[0] == lang}
        for leaf, budget in water_fill(top[lang], under, {k: weights.get(k, 1.0) for k in under}).items():
            used = sum(r.tokens for r in got if (r.lang, r.source) == leaf)
            assert budget - 1 <= used < budget + 30, leaf
    times = {}
    for r in got:
        times.setdefault(r.doc_id, []).append(r.epoch)
    assert all(sorted(t) == list(range(1, len(t) + 1)) and len(t) <= epochs for t in times.values())


def test_mixing_nothing(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert mixing.mix(df, {"lang": df.lang}, {}).count() == 0


def test_documents_without_an_id_are_mixed_in(spark):
    rows = [(None if i % 2 else i // 4, f"text {i}", "en", "a") for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.meet_weights(spark, df, "").collect()
    assert len(kept) == len(set(kept)) == 320 and set(map(tuple, kept)) <= set(rows)
    assert 120 < sum(r.doc_id is None for r in kept) < 200


@pytest.fixture(scope="module")
def model():
    return segment.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


TEXTS = [None, "", " ", "\n", "a", "the cat", "Hello  world\n é ① ﬁ\t x ", "日本語のテキスト 🎉", "x" * 3000,
         "many words here " * 300, "  both  ends   ", "A_b-c(d) = {e};\r\n"]


def test_samples_are_distinct_and_decode(spark, model):
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, pieces string")
    out = segment.sample_segmentations(df, model, k=3)
    rows = {}
    for r in out.collect():
        rows.setdefault(r.doc_id, []).append(r)
    assert set(rows) == set(range(len(TEXTS)))
    assert [len(rows[i]) for i in (0, 1)] == [1, 1] and len(rows[5]) == len(rows[9]) == 3
    for found in rows.values():
        assert len({tuple(r.pieces) for r in found}) == len(found)
        assert all(r.log_prob <= 1e-6 and r.log_inclusion <= 0 for r in found)
    for r in segment.decode(out, model, ["doc_id", "rank"]).collect():
        assert r.text == (TEXTS[r.doc_id] or "")
    again = segment.sample_segmentations(df.repartition(5), model, k=3)
    assert {(r.doc_id, r["rank"]): r.pieces for r in again.collect()} == \
        {(r.doc_id, r["rank"]): r.pieces for f in rows.values() for r in f}


def test_sampled_documents_decode_to_their_text(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.sampled_segmentations(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS))) and max(r["rank"] for r in rows) == 3
    assert all(r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest() for r in rows)


def test_inclusion_chances(model):
    """Over many keys, samples appear as often as exact sampling without replacement says."""
    vocab, n = segment.vocabulary(model), 6000
    score, times, weighted = {}, {}, {}
    for _, _, pieces, log_prob, log_inclusion in segment.sample_slice(vocab, list(range(n)), ["then"] * n, 2, 0):
        path = tuple(pieces.tolist())
        score[path] = math.exp(log_prob)
        times[path] = times.get(path, 0) + 1
        weighted[path] = weighted.get(path, 0) + math.exp(log_prob - log_inclusion) / n
    for path, p in score.items():
        rest = 1 - sum(score.values())  # segmentations never seen
        second = sum(q * p / (1 - q) for other, q in score.items() if other != path) + rest * p
        expected = p + second
        assert abs(times[path] / n - expected) < 5 * math.sqrt(expected / n) + 1e-3
        assert abs(weighted[path] - p) < 5 * math.sqrt(p / n) + 1e-3


def test_preference_pairs(spark):
    # The turns below are made up for the test.
    kind = "conv_id long, turn long, role string, text string, part string"
    shared = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Name a <|im_end|> colour")]
    good = [(1, *t, "x") for t in [*shared, (3, "assistant", "Blue"), (4, "user", "Thanks")]]
    bad = [(1, *t, "x") for t in [*shared, shared[0], (3, "assistant", None)]]  # one turn came twice
    good += [(2, 0, "user", "same", "x"), (3, 0, "user", "only here", "x"), (4, None, None, None, "x")]
    bad += [(2, 0, "user", "same", "x"), (4, None, "assistant", "late", "x")]
    got = chat.preference_turns(spark.createDataFrame(good, kind), spark.createDataFrame(bad, kind)).collect()
    one = sorted((r for r in got if r.conv_id == 1), key=lambda r: r.turn)
    assert "".join(r.prompt for r in one if r.part == "prompt") == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\nName a < |im_end|> colour<|im_end|>\n")
    assert [(r.chosen, r.chosen_mask, r.rejected, r.rejected_mask) for r in one[3:]] == [
        ("<|im_start|>assistant\nBlue<|im_end|>\n", True, "<|im_start|>assistant\n<|im_end|>\n", True),
        ("<|im_start|>user\nThanks<|im_end|>\n", False, None, None)]
    assert {r.conv_id for r in got} == {1, 4}
    assert chat.preference_turns(spark.createDataFrame([], kind), spark.createDataFrame([], kind)).count() == 0


def test_missing_ids_are_drawn_one_by_one(spark):
    rows = [(None if i % 2 else i, f"text {i}", "en", 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, epochs int")
    got = mixing.mix(df, {"lang": df.lang}, {}, share=0.3).collect()
    assert 300 <= len(got) <= 301 and 100 < sum(r.doc_id is None for r in got) < 200
    kept = mixing.keep_mixed(df, {"lang": df.lang}, {}, share=0.3)
    assert kept.columns == df.columns and sorted(r.doc_id or -1 for r in kept.collect()) == sorted(r.doc_id or -1 for r in got)
