"""Fill-in-the-middle documents and source differences against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm.fill_in_middle import fill_in_middle, restored
from ledgerline.llm.source_divergence import compare_sources, shares

UNITS = re.compile("[A-Za-z]+|[^A-Za-z]")


def cut(doc_id, text):
    text = text or ""
    units, digest = UNITS.findall(text), hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[n:n + 8], 16) for n in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_cut_at_the_chosen_units(spark, documents, no_documents, rows):
    made = [(n, text) for n, text in enumerate(["a", "a<", "<S", "S>b<", "𝒳𝒳 word$1\\", "\r\n x y\x85", "has <M> inside", "é" * 90, "> <P <"] * 20, 100)]
    docs = documents.select("doc_id", "text", "n").unionByName(spark.createDataFrame([(*r, None) for r in made], "doc_id long, text string, n string"))
    got = fill_in_middle(docs).withColumn("back", restored()).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((cut(*r) for r in [*rows, *made]), key=str)
    back = {r.doc_id: r.back for r in got if r.doc_id is not None}
    assert all(back[doc] == (text or "") for doc, text in [*rows, *made] if doc is not None)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(no_documents).count() == 0


def test_very_long_texts_are_cut_too(spark):
    texts = [(n, "word, " * 300_000 + "é" * 200_000 + "x" * 500_000) for n in range(3)]
    got = fill_in_middle(spark.createDataFrame(texts, "doc_id long, text string")).withColumn("back", restored()).collect()
    assert sorted(tuple(r)[:6] for r in got) == [cut(*r) for r in texts]
    assert all(r.back == texts[0][1] for r in got)


def differences(rows, least, reported):
    """The same report by comparing every pair of sources term by term."""
    langs, docs = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        langs[lang or ""][source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for lang, sources in langs.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = share(sum(sources.values(), Counter()))
        shown = {s: share(c) for s, c in sources.items()}
        for s, p in shown.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in shown.items() if o != s]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:reported])):
                out += [(lang, s, part, i.decode(), -v, n) for n, (v, i) in enumerate(sorted(found), 1)]
    return sorted(out)


def test_sources_are_compared_over_all_terms(spark):
    chosen = np.random.default_rng(4)
    words = ["Ane", "bor-CIT", "éa", "É", "dul1", "x", "a", "ß", "gim", "rare", "ΣΑ"]
    made = [(" ".join(chosen.choice(words, chosen.integers(0, 30), p=np.arange(1, 12) / 66)), lang, f"s{chosen.integers(0, k)}")
            for lang, k in (("en", 5), ("de", 2), ("xx", 1)) for _ in range(60)]
    made += [(None, "en", "silent"), ("", None, None), ("only here", "nn", "a"), (None, "nn", "b"), ("Ane " * 3, "en", None)] + [("Ane", "en", "s1")] * 9
    docs = spark.createDataFrame([(*r, 1, "t") for r in made], "text string, lang string, source string, n int, term string").repartition(5)
    got = compare_sources(docs, least_documents=8, reported_terms=4)
    assert sorted(tuple(r) for r in got.collect()) == differences(made, 8, 4)
    assert compare_sources(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_large_counts():
    counts, total = np.array([0, 7, 10**12 + 3, 8 * 10**15]), 9 * 10**15 + 1
    assert shares(counts, total).tolist() == [1 + 10**9 * (c + 5) // total for c in counts.tolist()]
