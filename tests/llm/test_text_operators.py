"""Operators on texts against plain statements of what they do."""

import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import repeat_filter
from ledgerline.llm.decontaminate import find_contaminated
from ledgerline.llm.line_dedup import drop_shared_lines
from ledgerline.llm.repeated_passages import ANCHOR_BYTES, MATCH_BYTES, NO_ID, PIECE_BYTES, remove_repeated_passages, suspected_runs
from ledgerline.llm.similar_documents import link_similar
from tests.llm.conftest import PROSE

SPACE = " \t\n\x0b\x0c\r"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(params=["usual filter", "full filter"])
def filter_size(request, monkeypatch):
    """Also a filter so small that nearly every hash passes it, as in a corpus too large for it."""
    if request.param == "full filter":
        monkeypatch.setattr(repeat_filter, "LEAST_BLOCK_BITS", 3)
        monkeypatch.setattr(repeat_filter, "MOST_BLOCK_BITS", 3)


def shingle_set(text, size):
    words = re.findall(rf"[^{SPACE}]+", lowered(text))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.usefixtures("filter_size")
def test_shared_lines(documents, no_documents, rows):
    holders = defaultdict(set)
    key = lambda line: lowered(line.strip(SPACE))
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 20:
                holders[key(line)].add(doc)
    want = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        want.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = drop_shared_lines(documents)
    assert got.columns == ["doc_id", "text", "n", "key", "n_lines", "n_dropped"]
    assert ordered(got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == ordered(want)
    assert sum(w[3] for w in want) > 0 and drop_shared_lines(no_documents).count() == 0


def without_repeats(rows):
    first = {}
    texts = [(NO_ID if doc is None else doc, (text or "").encode()) for doc, text in rows]
    for doc, text in texts:
        for at in range(len(text) - 99):
            first[text[at:at + 100]] = min(first.get(text[at:at + 100], (doc, at)), (doc, at))
    want = []
    for (doc, _), (place, text) in zip(rows, texts):
        gone = set()
        for at in range(len(text) - 99):
            if first[text[at:at + 100]] < (place, at):
                gone.update(range(at, at + 100))
        want.append((doc, bytes(b for i, b in enumerate(text) if i not in gone), len(text), len(gone), sum(i - 1 not in gone for i in gone)))
    return want


def remains(documents):
    return [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_passages(documents).collect()]


@pytest.mark.usefixtures("filter_size")
def test_repeated_passages(documents, no_documents, rows):
    assert ordered(remains(documents)) == ordered(without_repeats(rows)) and remove_repeated_passages(no_documents).count() == 0


def made_up_text(size, seed):
    return "".join(random.Random(seed).choices("abcdefgh ", k=size))


def test_repeated_passages_of_a_long_text(spark):
    """Passages over the places where a long text is cut for work, found earlier, later and in itself."""
    cut = PIECE_BYTES
    long = made_up_text(2 * cut + 5000, 1)
    long = long[:-2000] + long[cut - 700:cut + 300] + long[-1000:]
    rows = [(1, "x" + long[cut - 150:cut + 120]), (2, ""), (3, long), (4, long[2 * cut - 99:2 * cut + 1] + "y"), (5, long[cut - 400:cut + 400])]
    want = without_repeats(rows)
    assert ordered(remains(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))) == ordered(want)
    assert [w[3] for w in want] == [0, 0, 1270, 100, 800]


def test_a_long_text_is_searched_for_passages_in_little_memory():
    filled = repeat_filter.RepeatFilter({block: b"\xff" for block in range(repeat_filter.BLOCKS)}, 3)
    texts = pa.array([made_up_text(6_000_000, 2)])
    tracemalloc.start()
    try:
        strings = sum(int(np.sum(counts)) for _, _, counts, *_ in suspected_runs(texts, filled, MATCH_BYTES, ANCHOR_BYTES))
        assert strings == 6_000_000 - MATCH_BYTES + 1 and tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.usefixtures("filter_size")
def test_similar_documents(documents, no_documents, rows):
    for size, percent in ((4, 85), (5, 80)):
        sets, group = [shingle_set(text, size) for _, text in rows], list(range(len(rows)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    group = [group[j] if g == group[i] else g for g in group]
        name = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
        want = [(doc, len(s), name[g]) for (doc, _), s, g in zip(rows, sets, group)]
        assert ordered(link_similar(documents, size, percent).collect()) == ordered(want)
    assert link_similar(no_documents, 4, 85).count() == 0


def test_benchmark_items_in_documents(spark, documents, no_documents, rows):
    items = [(1, " ".join(PROSE[1].split()[20:50])), (2, "ONE two"), (3, None), (4, ""), (5, "not in any document at all"),
             (6, " ".join(["new", *PROSE[3].split()[5:40]])), (7, "two")]
    want = []
    for doc, text in rows:
        for item, words in items:
            asked = shingle_set(words, 5)
            held = shingle_set(text, 5) | shingle_set(text, min(5, len((words or "").split())) or 1)
            if asked and len(asked & held) >= 0.8 * len(asked):
                want.append((doc, item, len(asked), len(asked & held) / len(asked)))
    table = spark.createDataFrame(items, "item_id long, text string")
    assert ordered(find_contaminated(documents, table).collect()) == ordered(want) and len(want) > 3
    assert ordered(find_contaminated(documents, table, items_per_pass=2).collect()) == ordered(want)
    assert ordered(find_contaminated(documents, table, bytes_per_pass=200).collect()) == ordered(want)
    assert find_contaminated(no_documents, table).count() == find_contaminated(documents, table.limit(0)).count() == 0


def test_the_filter_grows_with_the_hashes_up_to_its_bound():
    sizes = [repeat_filter.block_bits(n) for n in (0, 10_000_000, 30_000_000, 60_000_000, 10 ** 12)]
    assert sizes == sorted(sizes) and sizes[0] == repeat_filter.LEAST_BLOCK_BITS < sizes[2] < sizes[-1] == repeat_filter.MOST_BLOCK_BITS
