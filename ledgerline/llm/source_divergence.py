"""How far the sources of a language differ in their use of words.

Every source's counts form a column over the language's vocabulary. The vocabulary is ordered so
that terms with equal counts lie together, which turns each column into few runs of equal values.
Two sources are compared by crossing the boundaries of their runs: within a crossed run both
shares are constant, so its difference counts once, times its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import record_batch, stored, table

LEAST_DOCUMENTS = 30
REPORTED_TERMS = 50
# Shares are whole numbers of this unit, with so many occurrences added to every term.
UNIT = 1_000_000_000
ADDED = 5

# Distinct terms that a task counts before it sends them on, and bytes of a text split at once.
HELD_TERMS = 500_000
PIECE_BYTES = 1 << 20
# Letters of ASCII, in lower case, and all bytes of other characters; everything else separates terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size unless a term is longer."""
    start = 0
    while start < len(text):
        end = start + PIECE_BYTES
        while end < len(text) and _TERM_BYTES[text[end]] != 32:
            end += 1
        yield text[start:end].translate(_TERM_BYTES).split()
        start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and documents ``docs``; a null term lists each source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = {}

        def send():
            for (lang, source), (n, documents) in held.items():
                terms = list(n)
                yield record_batch(lang=pa.array([lang] * (len(terms) + 1)), source=pa.array([source] * (len(terms) + 1)),
                                   term=pa.array([None, *terms], pa.binary()).cast(pa.string()), n=pa.array([0, *n.values()], pa.int64()),
                                   docs=pa.array([0, *(documents[t] for t in terms)], pa.int64()))
            held.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                n, documents = held.setdefault((lang, source), (Counter(), Counter()))
                found: set[bytes] = set()
                for terms in _terms(text):
                    n.update(terms)
                    found.update(terms)
                documents.update(found)
            if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
                yield from send()
        yield from send()

    parts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce("text", F.lit("")).cast("binary")).mapInArrow(
        count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(UNIT * (counts + ADDED) / total), by long division, so that no step leaves 64 bits."""
    out, rest = np.divmod(counts + ADDED, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def crossed_difference(a: np.ndarray, b: np.ndarray, runs_a: np.ndarray, runs_b: np.ndarray, ends: np.ndarray) -> int:
    """Sum of |a - b| over all terms; ``runs`` are the rows at which a column changes, ``ends`` the terms before each row."""
    starts = np.union1d(runs_a, runs_b)
    lengths = np.diff(np.append(ends[starts], ends[-1]))
    return int((np.abs(a[starts] - b[starts]) * lengths).sum())


def _share(count: str, total: str) -> Column:
    return F.expr(f"1 + ({UNIT} * cast({count} + {ADDED} as decimal(28,0))) div cast({total} as decimal(28,0))")


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, reported_terms: int = REPORTED_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` has every other source of the language with the summed difference of all shares,
    part ``term`` the terms that a source uses more than its language does. A share is a term's part
    of the source's occurrences, smoothed. Only terms in at least ``least_documents`` documents of
    the language count. Null languages, sources and texts are empty ones, repeated rows count each,
    and other columns are ignored. Without documents there are no rows.
    """
    counted = stored(count_terms(docs), "source-terms")
    vectors = stored(counted.filter("term is not null").groupBy("lang", "term")
                     .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("held"))
                     .filter(F.col("docs") >= least_documents).drop("docs"), "term-vectors")
    # One row for each source. The result has one for each pair of them, so their list is small beside it.
    sizes = vectors.select("lang", F.explode("held").alias("h")).groupBy("lang", "h.source").agg(F.sum("h.n").alias("total"))
    vocabulary = vectors.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = stored(counted.filter("term is null").select("lang", "source").join(sizes, ["lang", "source"], "left")
                    .join(vocabulary, "lang", "left").na.fill(0), "source-sizes")
    sources: dict[str, dict[str, int]] = {}
    terms: dict[str, int] = {}
    for row in groups.collect():
        sources.setdefault(row.lang, {})[row.source] = row.total + ADDED * row.terms
        terms[row.lang] = row.terms
    places = {lang: {s: n for n, s in enumerate(totals)} for lang, totals in sources.items()}

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in dict.fromkeys(langs):
                rows = np.flatnonzero(langs == lang)
                place, totals = places[lang], list(sources[lang].values())
                counts = np.zeros((len(totals), len(rows)), np.int64)
                for row, held in enumerate(batch.column(1).take(pa.array(rows)).to_pylist()):
                    for one in held:
                        counts[place[one["source"]], row] = one["n"]
                ends = np.concatenate(([0], np.cumsum(batch.column(2).to_numpy()[rows])))
                columns = [shares(c, total) for c, total in zip(counts, totals)]
                runs = [np.flatnonzero(np.diff(c, prepend=c[0] - 1)) for c in columns]
                total = sums.setdefault(lang, np.zeros((len(totals),) * 2, np.int64))
                for i in range(len(totals)):
                    for j in range(i):
                        total[i, j] += crossed_difference(columns[i], columns[j], runs[i], runs[j], ends)
        for lang, total in sums.items():
            i, j = np.tril_indices(len(total), -1)
            names = np.array(list(places[lang]), object)
            yield record_batch(lang=pa.array([lang] * len(i), pa.string()), source=pa.array(names[i], pa.string()),
                               item=pa.array(names[j], pa.string()), value=pa.array(total[i, j]))

    # Terms with equal counts everywhere are one row with their number; sorted, equal counts lie together.
    # The ranges go by short keys, because Spark sends a sample of them to the driver.
    ordered = (vectors.groupBy("lang", "held").agg(F.count("*").alias("length"), F.first("n").alias("n"))
               .repartitionByRange("lang", "n", F.xxhash64("held")).sortWithinPartitions("lang", "held").drop("n"))
    pairs = ordered.mapInArrow(cross, "lang string, source string, item string, value long")
    # Languages without any such term still list their pairs, at no distance.
    bare = groups.filter("terms = 0").select("lang", "source")
    pairs = pairs.unionByName(bare.join(bare.withColumnRenamed("source", "item"), "lang").filter("source > item")
                              .select("lang", "source", "item", F.lit(0).cast("long").alias("value")))
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    used = (vectors.select("lang", F.col("term").alias("item"), F.col("n").alias("lang_n"), F.explode("held").alias("h"))
            .select("lang", "item", "lang_n", "h.source", "h.n").join(groups, ["lang", "source"])
            .withColumn("value", _share("n", f"total + {ADDED} * terms") - _share("lang_n", f"lang_total + {ADDED} * terms"))
            .filter("value > 0").select("lang", "source", "item", "value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return (pairs.select("*", F.lit("pair").alias("part"), place.alias("rank")).select(*columns)
            .unionByName(used.select("*", F.lit("term").alias("part"), place.alias("rank")).filter(F.col("rank") <= reported_terms).select(*columns)))


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between all sources of the corpus, and the terms that stand out in each."""
    return compare_sources(table(spark, base_dir, "documents"))
