"""Personal data and the words that reveal it.  All names, addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

from quarry.llm import disclosure, jobs

KNOWN = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
         ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(n) < 256 for n in s.split("."))),
         ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and check_digit(digits(s))),
         ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15))


def digits(text):
    return re.sub("[^0-9]", "", text)


def check_digit(number):
    total = 0
    for k, c in enumerate(reversed(number)):
        total += int(c) if k % 2 == 0 else sum(map(int, str(2 * int(c))))
    return total % 10 == 0


def plain_spans(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, good in KNOWN
            for m in re.finditer(pattern, text or "") if good(m.group())]


ODD = [None, "", "a@b.c@d.e x@y @q.r@s.t .%+-@a-b.c.", "1.2.3.4.5 300.1.2.3.4 001.2.3.0256 1.2.3", "é 4539 1488 0343 6467-",
       "4539148803436467 45391488034364670 4539-1488-0343-6467+49 (0)30 / 1234", "+49 30 1234567. +1+2345678 +12345678901234567",
       "x" * 300_000 + "@a.b", "1" * 200_000, "0" * 5000 + "1.1.1.1", "+1" + "(" * 100_000, "1.2.3.4" * 20_000]


def test_identifiers_match_their_patterns():
    rnd = random.Random(1)
    texts = ODD[:7] + ["".join(rnd.choice("0123456789 -.@+()aé4") for _ in range(60)) for _ in range(3000)]
    for text in texts:
        assert [f"{k}:{a}:{z}" for k, a, z, _ in disclosure.identifiers(text or "")] == plain_spans(text), text
    for text in ODD[7:]:  # long texts take no longer than their length asks for
        disclosure.identifiers(text)
    assert disclosure.identifiers(ODD[7]) == [("email", 0, 300_004, ODD[7])]


def corpus():
    rnd = random.Random(3)
    words = ["".join(rnd.choice("bdfglmnprstz") + rnd.choice("aeiou") for _ in range(rnd.randint(2, 4))) for _ in range(3000)]
    some = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    texts = [f"{some(20)} Zimmermann {some(2)} +49 30 5550101 {some(20)}" for _ in range(6)]
    texts += [f"{some(30)} Zimmermann {some(5)}"]
    passage = f"{some(20)} Copperfield {some(2)} copied@example.org {some(20)}"
    texts += [passage.replace(" ", f" {w} ", 1) for w in words[:40]] + [passage] * 400
    return texts + [some(40) for _ in range(400)]


def test_revealing_words_are_found_everywhere(spark):
    texts = corpus()
    df = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate([*texts, None, ""])],
                               "doc_id long, text string, key string, _key string")
    got = {r.doc_id: r for r in disclosure.find_personal_data(df).collect()}
    assert len(got) == len(texts) + 2 and got[len(texts)].spans == got[len(texts) + 1].spans == []
    terms = {i: {texts[i][s.start:s.end] for s in r.spans if s.kind == "term"} for i, r in got.items() if i < len(texts)}
    assert all(terms[i] == {"Zimmermann"} for i in range(7))  # also where the number does not stand
    assert not any(terms[i] for i in range(7, len(texts)))  # copies of one passage and plain texts
    clean = {r.doc_id: r.text for r in disclosure.sanitise(df).collect()}
    assert clean[6] == texts[6].replace("Zimmermann", "Z.") and clean[len(texts)] is None
    assert "[phone]" in clean[0] and "555" not in clean[0] and "[email]" in clean[60]
    assert clean[len(texts) - 1] == texts[-1] and len(clean) == len(texts) + 2


def test_sanitised_forms():
    assert [disclosure.coarser(w) for w in ("Anna", "53115", "b2b")] == ["A.", "53***", "b."]
    spans = [{"start": 2, "end": 5, "shown": "#"}, {"start": 0, "end": 4, "shown": "*"}, {"start": 6, "end": 7, "shown": "-"}]
    assert disclosure.masked("abcdefgh", spans) == "*f-h"


def test_personal_data_table(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(ODD[:7])] + [(3, ODD[3]), (None, "a@b.c")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.document_personal_data(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        wanted = plain_spans(dict(rows)[r.doc_id])
        assert r.spans == ",".join(wanted) and r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k[0]) for s in wanted) for k in KNOWN]


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert disclosure.find_personal_data(df).count() == 0 and disclosure.sanitise(df).count() == 0
