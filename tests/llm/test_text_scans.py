"""Secret, licence, URL and quality operators on small invented rows.

All credentials, URLs and texts in this file are made up for the tests.
"""

import hashlib
import random
import re
import string
import time

import numpy as np

from quarry.llm import licenses, quality, secrets, urls


def plain_secrets(text):
    found = []
    for m in re.finditer(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m.group(2)) >= 8:
            found.append((m.start(), 0, f"assign:{m.start()}:{m.end()}"))
    for k, kind, pattern, least in ((1, "access", r"AKIA[A-Z0-9]+", 16), (2, "hex", r"[0-9a-f]+", 32)):
        found += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text)
                  if len(m.group()) >= least]
    return ",".join(f[2] for f in sorted(found))


def made_up_texts():
    rnd = random.Random(4)
    pick = lambda chars, n: "".join(rnd.choice(chars) for _ in range(n))
    texts = [None, "", "password: short", 'é "API_KEY" = "abcdef.ghij"', "ſecret=abcdefghijk toKen=abcdefghijk",
             f"x{pick('0123456789abcdef', 40)}y AKIA{pick(string.ascii_uppercase, 16)} AKIASHORT"]
    for _ in range(40):
        texts.append(f"the key {pick(string.ascii_letters + string.digits, 40)} and token={pick('abcdef0123456789', 32)}")
    texts += ["Donaudampfschifffahrtsgesellschaftskapitaen and internationalisation_of_things matter"] * 60
    return texts


def test_known_secrets_match_their_patterns(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in secrets.find_secrets(df).collect()}
    for i, text in enumerate(texts):
        assert got[i].known_sha256 == hashlib.sha256(plain_secrets(text or "").encode()).hexdigest(), text
    random_finds = [sum(s.kind == "random" for s in got[i].spans) for i in range(len(texts))]
    assert sum(n > 0 for n in random_finds[6:46]) >= 38  # 40 random keys without a known format
    assert sum(random_finds[46:]) == 0  # ordinary long words


def test_masked_texts_hold_no_secret(spark):
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(made_up_texts())], "doc_id long, text string, n_chars long")
    masked = secrets.mask_secrets(df, length_col="n_chars").collect()
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in masked)
    assert not any(plain_secrets(r.text or "") for r in masked)
    assert secrets.mask("a token=abcdefgh b", {}, "*") == "a * b"
    assert secrets.find_secrets(df.limit(0)).count() == 0


def test_random_values_after_a_name(spark):
    rnd = random.Random(8)
    keys = ["".join(rnd.choice(string.ascii_letters + string.digits) for _ in range(40)) for _ in range(40)]
    forms = ["AWS_SECRET_ACCESS_KEY={}", "https://a.org/f?sig={}&part=1", "export SIGNING={}==", "a=b={}"]
    texts = [forms[i % 4].format(k) for i, k in enumerate(keys)]
    texts += ["title=internationalisation_of_things&page=donaudampfschifffahrtsgesellschaft"] * 60
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(df).collect()}
    hidden = [masked[i] == forms[i % 4].replace("{}==", "{}").format("[secret]") for i in range(40)]
    assert sum(hidden) >= 38
    assert all(masked[i] == texts[i] for i in range(40, 100))


def test_licence_phrases_and_rules(spark):
    texts = [None, "", "Released under the MIT License.", "Licensed under CC BY-NC 4.0.",
             "MIT\nLicense mit-license, the Apache_License, version 2.0 é", "submit license", "mit é license",
             "This work is licensed under the GNU General Public License, version 3.", "Er kam mit Brot"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(df).collect()}
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for i, text in enumerate(texts):
        words = re.findall(word, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        starts = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r.n_words, r.n_phrases) == (len(words), len(starts))
        assert (r.first_word, r.last_word) == (min(starts)[0] if starts else None, max(starts)[0] if starts else None)
        assert r.phrase_labels == sorted({s[1] for s in starts}) and 0 <= r.score <= 1
    labels = lambda i: {f.label for f in got[i].finds}
    assert labels(2) == {"mit"} and labels(3) == {"cc-by-nc-4.0"} and labels(7) == {"gpl-3.0"}
    assert "apache-2.0" in labels(4) and not labels(5) and not labels(8) and got[8].score == 0


def test_licences_without_version_or_grant():
    cases = {"available under the Creative Commons Attribution-ShareAlike License": {"cc-by-sa"},
             "Photo: CC BY-SA 4.0": {"cc-by-sa-4.0"}, "this code is GPLv3": {"gpl-3.0"},
             "Released under the LGPL.": {"lgpl"}, "licensed under the GNU Affero General Public License": {"agpl"},
             "published under the GNU Free Documentation License": {"gfdl"},
             "distributed under the SIL Open Font License, Version 1.1": {"ofl-1.1"},
             "You may use it under the Artistic License": {"artistic"},
             "Creative Commons Namensnennung - Weitergabe unter gleichen Bedingungen 3.0": {"cc-by-sa-3.0"},
             "Foto: Creative Commons Reconocimiento-CompartirIgual": {"cc-by-sa"},
             "Tous droits réservés": {"reserved"}, "the MIT and the ISC": set(), "sent to you in cc by mail": set(),
             "a film that takes artistic license": set(), "une voiture au GPL": set(), "apache helicopters": set()}
    for text, labels in cases.items():
        joined = b" " + b" ".join(licenses.words_of(text.encode())) + b" "
        assert {r.label for r, _, _ in licenses.detections(joined)} == labels, text


def test_longer_finds_of_higher_priority_win():
    joined = b" licensed under the apache license version 2 0 "
    assert [(r.label, r.priority) for r, _, _ in licenses.detections(joined)] == [("apache-2.0", 60)]


RULES = [urls.Rule("allow", "com", "/"), urls.Rule("block", "example.com", "/en/"),
         urls.Rule("allow", "www.example.com", "/en/"), urls.Rule("block", "net", "/es/")]


def test_url_rules_and_terms(spark):
    cases = [(None, "", "", None, "allow"), ("no scheme", "", "", None, "allow"),
             ("http://A.Example.COM/en/1?q#f", "a.example.com", "/en/1", "example.com/en/", "block"),
             ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
             ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
             ("http://example.com", "example.com", "", None, "allow"),
             ("x://y.net/es/a://b", "y.net", "/es/a://b", "net/es/", "block"),
             ("http://spam-shop.org/", "spam-shop.org", "/", None, "block"),
             ("http://spamalot.org/", "spamalot.org", "/", None, "allow"),
             ("http://cheap.org/cheap/cheap", "cheap.org", "/cheap/cheap", None, "allow"),
             ("http://cheap-pills.org/", "cheap-pills.org", "/", None, "block"),
             ("http://h.org?x=/y", "h.org", "", None, "allow"), ("://q.org/a?b", "q.org", "/a", None, "allow")]
    df = spark.createDataFrame([(i, c[0], "clash") for i, c in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: r for r in urls.judge_urls(df, RULES).collect()}
    for i, (_, *wanted) in enumerate(cases):
        assert [got[i].host, got[i].path, got[i].rule, got[i].verdict] == wanted, cases[i]
    assert urls.judge_urls(df.limit(0), RULES).count() == 0


def test_url_vocabulary(spark):
    bad = ["online-slots.org", "best-payday.org", "roulette.org/play", "free-discount-bonus.org", "blog.adult-x.org",
           "sportwetten.org", "a.org/machines-a-sous", "apuestas-deportivas.org", "kredit-sofort-gratis.org",
           "rencontres-coquines.org"]
    good = ["a.org/adult-education", "a.org/loan/loans", "a.org/free-software", "a.org/poker", "a.org/time-slots?x=1",
            "en.wikipedia.org/wiki/Malware", "en.wikipedia.org/wiki/Valium", "a.org/anti-spam-policy",
            "a.org/how-to-remove-malware", "bibliothek.org/kostenlos", "a.org/credit/credits", "a.org/premios/premio", "sussex.org"]
    df = spark.createDataFrame([(i, f"http://{u}") for i, u in enumerate(bad + good)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(df).collect()}
    assert [u for i, u in enumerate(bad + good) if (got[i] == "block") != (u in bad)] == []


def test_quality_on_held_out_texts(spark):
    rnd = random.Random(2)
    words = ["".join(rnd.choice("aeiourstln") for _ in range(rnd.randint(2, 8))) for _ in range(500)]
    rows, labels = [], []
    for i in range(600):
        some = [rnd.choice(words) for _ in range(rnd.randint(5, 80))]
        good = i % 3 > 0
        rows.append((i, " ".join(some).capitalize() + "." if good else "!! ".join(w.upper() for w in some), "x"))
        if i < 400:
            labels.append((i, int(good)))
    rows += [(600, None, "x"), (601, "", "x"), (602, "word " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train(docs, marks)
    scores = {r.doc_id: r.score for r in quality.score_texts(docs, model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == (i % 3 > 0) for i in range(400, 600)]) > 0.97
    kept = {r.doc_id for r in quality.keep_good(docs, model).collect()}
    assert kept == {i for i, s in scores.items() if s >= 0.3}
    empty = quality.train(docs.limit(0), marks)
    assert {r.score for r in quality.score_texts(docs, empty).collect()} == {0.5}


def test_fit_settles_on_separable_labels():
    rng = np.random.default_rng(8)
    for n in (3, 20, 150, 1500):
        for gap in (0.02, 0.2, 2.0):
            y = (rng.random(n) < 0.85).astype(float)
            a = np.where(y > 0, gap, -gap) + rng.normal(0, 0.05, n)
            f = np.column_stack([a, rng.normal(-1, 0.3, n), rng.normal(0.6, 0.1, n)])
            x = np.column_stack([np.ones(n), f, *[f[:, i] * f[:, j] for i in range(3) for j in range(i, 3)]])
            w = quality._logistic(x, y)
            slope = x.T @ (y - 1 / (1 + np.exp(-x @ w))) - 0.01 * w
            assert np.abs(slope).max() < 1e-4, (n, gap)


def test_outermost_finds_equal_all_comparisons():
    rnd = random.Random(7)
    for _ in range(300):
        found = []
        for _ in range(rnd.randint(0, 12)):
            start = rnd.randint(0, 12)
            found.append((licenses.Rule(rnd.choice("abc"), (), rnd.choice((20, 60, 100)), ""), start, start + rnd.randint(1, 6)))
        ranked = sorted(found, key=lambda f: (-f[0].priority, f[1] - f[2], f[1], f[0].label))
        kept = []
        for rule, start, end in ranked:
            if not any(a <= start and end <= z for _, a, z in kept):
                kept.append((rule, start, end))
        assert licenses.outermost(found) == sorted(kept, key=lambda f: f[1:])


def seconds(work, *args):
    best = float("inf")
    for _ in range(3):
        began = time.process_time()
        work(*args)
        best = min(best, time.process_time() - began)
    return best


def test_long_texts_take_time_in_proportion():
    rnd = random.Random(9)
    licence = b" licensed under the apache license version 2 0 mit license" * 2000 + b" "
    scan = lambda t: (licenses.detections(t), licenses.phrase_starts(t, list(licenses.PHRASES)))
    assert seconds(scan, licence * 4) < 8 * seconds(scan, licence)
    keys = " ".join("".join(rnd.choice(string.ascii_letters + string.digits) for _ in range(40)) for _ in range(1000))
    limits = {secrets.length_class("x" * 40): 1}
    assert seconds(secrets.spans_of, " ".join([keys] * 4), limits) < 8 * seconds(secrets.spans_of, keys, limits)
