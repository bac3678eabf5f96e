"""Personal data in texts against plain patterns, and the score on texts with known findings. All data here is made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import personal_data
from ledgerline.llm.personal_data import KINDS, chosen_spans, find_personal_data, fit_judge, passes_luhn, strict_spans


def plain_findings(text):
    """The patterns as written, without care for speed."""
    number = lambda s: re.sub("[^0-9]", "", s)
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m.group().split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(number(m.group())) <= 19 and passes_luhn(number(m.group()))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(number(m.group())) <= 15]
    return sorted(found)


def test_findings_are_those_of_the_patterns():
    chosen = random.Random(5)
    parts = ["a", "b.c", "@", "@@", ".", "-", " ", "+", "+1", "7", "12", "255", "256", "0008", "(", ")", "4111 1111 1111 1111", "é", "_", "%", "\n", "1.2.3.4", "x@y.zz"]
    for _ in range(20_000):
        text = "".join(chosen.choices(parts, k=chosen.randint(0, 16)))
        assert strict_spans(text) == plain_findings(text), text


def test_check_digits():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112") and passes_luhn("79927398713")


def phone(n):
    return f"({200 + n % 700}) 555-{1000 + n * 37 % 9000}"


@pytest.fixture(scope="module")
def texts():
    """Made-up sentences with phone numbers and addresses, and with order numbers that are neither."""
    made = []
    for n in range(400):
        made += [f"Please call +1 {phone(n)} before noon", f"write to user{n}@mail{n % 7}.example.com today", f"order #{n * 7919 + 10**9:012d}x was sent"]
    return [*enumerate(made), (None, None), (5000, ""), (5000, "")]


def test_trees_add_loosely_written_findings_and_leave_numbers_alone(spark, texts, no_documents):
    docs = spark.createDataFrame([(*r, "x", 1) for r in texts], "doc_id long, text string, kind string, start int")
    trees, least = fit_judge(docs)
    loose, plain = "Please call (415) 555-0199 before noon", "order #000123456789x was sent"
    strict, spans = chosen_spans(loose, trees.scores, least)
    assert strict == [] and [(loose[a:b], KINDS[k]) for a, k, b in spans] == [("(415) 555-0199", "phone")]
    assert chosen_spans(plain, trees.scores, least) == (strict_spans(plain),) * 2
    got = {r.doc_id: r for r in find_personal_data(docs, with_text=True).collect()}
    for doc, text in texts[:60]:
        assert [(s.start, KINDS.index(s.kind), s.end) for s in got[doc].strict] == plain_findings(text)
        assert set(got[doc].strict) <= set(got[doc].spans)
    assert got[1].redacted == "write to <email> today" and got[5000].redacted == "" and got[None].spans == []
    assert find_personal_data(no_documents).count() == 0


def test_trees_learn_from_every_example(spark, monkeypatch):
    """Over 20,000 different examples, from made-up numbers and addresses."""
    chosen = random.Random(3)
    made = [f"{'7' * chosen.randint(0, 20)} a{''.join(chosen.choices('abc.-0123456789', k=chosen.randint(5, 40)))}@mail.example.com" for _ in range(9000)]
    docs = spark.createDataFrame([(t,) for t in made], "text string")
    taught = {}

    class Learner:
        def __init__(self, **_):
            pass

        def fit(self, training):
            taught.update({r.good: (r.rows, r.n) for r in training.groupBy("good").agg(F.count("*").alias("rows"), F.sum("n").alias("n")).collect()})
            raise InterruptedError

    monkeypatch.setattr(personal_data, "GBTClassifier", Learner)
    with pytest.raises(InterruptedError):
        fit_judge(docs)
    seen = [r.text for r in docs.filter(F.pmod(F.xxhash64("text"), F.lit(5)) > 0).collect()]
    examples = [(good, tuple(features)) for text in seen for good, features in personal_data._examples(text)]
    assert len(set(examples)) > 20_000
    assert taught == {good: (len({e for e in examples if e[0] == good}), sum(e[0] == good for e in examples)) for good in taught}


def test_long_runs_are_read_in_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "a@" * 500_000, "+1" * 500_000, "user@mail.example.com " * 50_000):
        strict, spans = chosen_spans(text, lambda features: np.zeros(len(features)), dict.fromkeys(range(4), 0.5))
        assert set(strict) <= set(spans) and sum(kind == 0 for _, kind, _ in strict) == text.count("user@")
