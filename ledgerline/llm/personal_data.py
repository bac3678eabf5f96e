"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is certainly personal data. Loose ones propose every span that might be,
overlapping ones too: numbers without a country code, odd separators, spelled-out addresses.
Boosted trees then judge each proposal by its form and by what stands around it. They learn from
the corpus itself: strict findings are good examples, also when rewritten in the loose ways that
people use, and proposals that no strict finding touches are bad ones. The least score that counts
is set for each kind on documents that the trees have not seen.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import record_batch, stored, table

KINDS = ("email", "ip", "card", "phone")

TREES = 12
TREE_DEPTH = 3
# Of the spans added above a kind's threshold, the share that must be good on unseen documents.
WANTED_PRECISION = 0.99
# Examples of a kind without which nothing is added to it.
LEAST_EXAMPLES = 20
# Steps of the score at which a threshold may stand, so that all examples are counted in a short table.
SCORE_STEPS = 10_000

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# What may be personal data: each pattern tries once at each place and reads a bounded span.
_LOOSE = (
    ("email", re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?: ?(?:@|\[at\]|\(at\)) ?| at )"
                         r"[A-Za-z0-9-]{1,63}+(?:(?:\.| ?\[dot\] ?| ?\(dot\) ?| dot )[A-Za-z0-9-]{2,63}+){1,4}")),
    ("ip", re.compile(r"(?<![0-9])[0-9]{1,3}(?: ?(?:\.|\[\.\]|\(\.\)) ?[0-9]{1,3}){3}(?![0-9])")),
    ("card", re.compile(r"(?<![0-9])[0-9](?:[ ./-]{0,2}[0-9]){11,18}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9])(?:\+ ?|00)?\(?[0-9](?:[ ()./-]{0,3}[0-9]){8,14}(?![0-9])")),
)
# Words near a span that speak for a kind.
_CUES = {"email": ("mail", "contact", "write"), "ip": ("ip", "host", "server"), "card": ("card", "visa", "credit"),
         "phone": ("tel", "phone", "call", "mobile", "fax")}
_CONTEXT = 24
FEATURES = ("kind", "length", "digits", "letters", "separators", "groups", "longest_group", "shortest_group", "distinct_digits",
            "checksum", "small_parts", "bracket", "glued_before", "glued_after", "sign_before", "sign_after", "digits_around", "cue")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; every character is read a bounded number of times."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all certain findings, by start and kind; ends are exclusive."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m.group().split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 37:
            digits = re.sub("[ -]", "", m.group())
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m.group()) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def span_features(text: str, start: int, kind: int, end: int) -> list[float]:
    """The ``FEATURES`` of a proposed span; a plus sign is no feature, or the trees would learn only that."""
    span, before, after = text[start:end], text[max(0, start - _CONTEXT):start], text[end:end + _CONTEXT]
    groups = re.findall("[0-9]+", span) or [""]
    digits = "".join(groups)
    sizes = [len(g) for g in groups]
    near = (before + " " + after).lower()
    last, first = before[-1:], after[:1]
    return [float(v) for v in (
        kind, len(span), len(digits), sum(c.isalpha() for c in span), len(re.findall("[^A-Za-z0-9]+", span)), len(groups), max(sizes), min(sizes),
        len(set(digits)), bool(digits) and passes_luhn(digits), all(len(g) < 4 and int(g or 0) <= 255 for g in groups), "(" in span,
        last.isalnum(), first.isalnum(), bool(last) and not last.isalnum() and not last.isspace(),
        bool(first) and not first.isalnum() and not first.isspace() and first not in ".,;:!?", sum(c.isdigit() for c in near),
        any(c in near for c in _CUES[KINDS[kind]]))]


def _loosened(span: str, kind: int) -> list[str]:
    """The ways in which people also write a finding."""
    if kind == 0:
        name, domain = span.rsplit("@", 1)
        return [f"{name} at {domain.replace('.', ' dot ')}", f"{name}[at]{domain}", f"{name} @ {domain}"]
    if kind == 1:
        return [span.replace(".", "[.]"), span.replace(".", " . ")]
    if kind == 2:
        digits = re.sub("[ -]", "", span)
        return [".".join(digits[n:n + 4] for n in range(0, len(digits), 4))]
    bare = re.sub(r"^\+[0-9]{1,3}[ .-]", "", span)
    return [bare, bare.replace(" ", "-"), re.sub("[()]", "", bare)]


def _proposals(text: str) -> Iterator[tuple[int, int, int]]:
    for kind, (_, pattern) in enumerate(_LOOSE):
        for m in pattern.finditer(text):
            yield m.start(), kind, m.end()


def _examples(text: str) -> Iterator[tuple[float, list[float]]]:
    """Labelled features of a text's proposals and of its findings in all their forms."""
    strict = strict_spans(text)
    for start, kind, end in strict:
        before, after = text[max(0, start - _CONTEXT):start], text[end:end + _CONTEXT]
        for written in (text[start:end], *_loosened(text[start:end], kind)):
            yield 1.0, span_features(before + written + after, len(before), kind, len(before) + len(written))
    for proposal in _untouched(_proposals(text), strict):
        yield 0.0, span_features(text, *proposal)


def _untouched(proposals: Iterable[tuple[int, int, int]], strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The proposals that share no character with a strict finding."""
    starts = [a for a, _, _ in strict]
    reach = list(accumulate((b for _, _, b in strict), max))  # the furthest end up to each finding
    kept = []
    for start, kind, end in proposals:
        before = bisect_left(starts, end)
        if not before or reach[before - 1] <= start:
            kept.append((start, kind, end))
    return kept


class BoostedTrees:
    """Trained trees as arrays, to score many rows at once inside a task."""

    def __init__(self, model):
        self.trees = [(weight, self._flat(tree._java_obj.rootNode())) for weight, tree in zip(model.treeWeights, model.trees)]

    @staticmethod
    def _flat(root) -> np.ndarray:
        """Rows of (feature, threshold, left, right, value); a leaf leads to itself."""
        nodes, rows = [root], []
        for node in nodes:  # grows while it is read
            at = len(rows)
            if node.subtreeDepth():
                rows.append((node.split().featureIndex(), node.split().threshold(), len(nodes), len(nodes) + 1, 0.0))
                nodes += [node.leftChild(), node.rightChild()]
            else:
                rows.append((0, 0.0, at, at, node.prediction()))
        return np.array(rows)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The chance, from 0 to 1, that each row of features is personal data."""
        margin, rows = np.zeros(len(features)), np.arange(len(features))
        for weight, tree in self.trees:
            at = np.zeros(len(features), np.int64)
            for _ in range(TREE_DEPTH):
                left = features[rows, tree[at, 0].astype(np.int64)] <= tree[at, 1]
                at = np.where(left, tree[at, 2], tree[at, 3]).astype(np.int64)
            margin += weight * tree[at, 4]
        return 1 / (1 + np.exp(-2 * margin))


def fit_judge(docs: DataFrame) -> tuple[BoostedTrees | None, dict[int, float]]:
    """Trees learned from the texts, and the least score of every kind that may be added.

    Both come from all labelled spans, equal ones being one with more weight: those of four fifths
    of the documents, chosen by a hash, train the trees, and all others set the thresholds.
    Without enough of either class there are no trees, and only strict findings count.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [(seen, *e) for text, seen in zip(*(c.to_pylist() for c in batch.columns)) for e in _examples(text)]
            if made:
                seen, good, features = zip(*made)
                yield record_batch(seen=pa.array(seen), good=pa.array(good), features=pa.array(features, pa.list_(pa.float64())))

    found = stored(docs.filter("text != ''").select("text", F.pmod(F.xxhash64("text"), F.lit(5)) > 0)
                   .mapInArrow(label, "seen boolean, good double, features array<double>").groupBy("seen", "good", "features")
                   .agg(F.count("*").alias("n"), (1 + F.log(F.count("*"))).alias("weight")), "span-examples")
    training = found.filter("seen").select("good", "n", "weight", array_to_vector("features").alias("features"))
    classes = {r.good: r.n for r in training.groupBy("good").agg(F.sum("n").alias("n")).collect()}
    if min(classes.get(0.0, 0), classes.get(1.0, 0)) < LEAST_EXAMPLES:
        return None, {}
    trees = BoostedTrees(GBTClassifier(labelCol="good", weightCol="weight", maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=7).fit(training))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array(batch.column("features").to_pylist()).reshape(-1, len(FEATURES))
            yield record_batch(kind=pa.array(features[:, 0].astype(np.int32)), score=pa.array(trees.scores(features)),
                               n=batch.column("n"), good=batch.column("good"))

    steps = (found.filter("not seen").select("good", "n", "features").mapInArrow(score, "kind int, score double, n long, good double")
             .groupBy("kind", F.floor(F.col("score") * SCORE_STEPS).alias("step"))
             .agg(F.min("score").alias("score"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("right")).toPandas())
    least = {}
    for kind, ranked in steps.sort_values("score", ascending=False).groupby("kind"):
        enough = ranked.score[ranked.right.cumsum() >= WANTED_PRECISION * ranked.n.cumsum()]
        if ranked.n.sum() >= LEAST_EXAMPLES and len(enough):
            least[kind] = max(0.5, float(enough.iloc[-1]))
    return trees, least


def chosen_spans(text: str, score: Callable[[np.ndarray], np.ndarray] | None, least: dict[int, float]) -> tuple[list, list]:
    """Strict findings, and all spans to redact: those, and the best proposals that touch none of them nor each other."""
    strict = strict_spans(text)
    open_ones = _untouched((p for p in _proposals(text) if p[1] in least), strict) if score else []
    if not open_ones:
        return strict, strict
    scores = score(np.array([span_features(text, *p) for p in open_ones]))
    added: list[tuple[int, int, int]] = []
    taken: set[int] = set()
    for n in np.argsort(-scores, kind="stable"):
        start, kind, end = open_ones[n]
        if scores[n] >= least[kind] and taken.isdisjoint(range(start, end)):
            taken.update(range(start, end))
            added.append(open_ones[n])
    return strict, sorted(strict + added)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       with_text: bool = False) -> DataFrame:
    """``doc_id`` and the arrays ``strict`` and ``spans`` of (kind, start, end) for every document.

    Places count characters, ends are exclusive. ``spans`` holds every strict finding and what the
    trees add. ``with_text`` adds ``redacted``, the text with the kind in place of each span. A null or empty text has none. Repeated rows are returned each, and other columns are
    ignored. Long texts are read whole, in time that grows with their length.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    trees, least = fit_judge(texts)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
        for batch in batches:
            found = [chosen_spans(text, trees.scores if trees else None, least) for text in batch.column(1).to_pylist()]
            yield record_batch(doc_id=batch.column(0), strict=pa.array([written(s) for s, _ in found], pa.list_(kind)),
                               spans=pa.array([written(s) for _, s in found], pa.list_(kind)),
                               **({"redacted": pa.array([redact(t, s) for t, (_, s) in zip(batch.column(1).to_pylist(), found)], pa.string())} if with_text else {}))

    spans = "array<struct<kind:string,start:long,end:long>>"
    return texts.mapInArrow(find, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, strict {spans}, spans {spans}{', redacted string' if with_text else ''}")


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one."""
    out, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def documents_with_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of certain findings in every document of the corpus, their checksum, and all spans to redact."""
    found = find_personal_data(table(spark, base_dir, "documents"))
    listed = lambda c: F.concat_ws(",", F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return found.select("doc_id", *[F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))
