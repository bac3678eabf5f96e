"""Removal of lines that many documents share.

A filter of line hashes seen again picks the suspected lines. Only their hashes are shuffled,
to count documents exactly and to choose the document that keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import column_bytes, record_batch, stored, table
from ledgerline.llm.repeat_filter import find_repeats
from ledgerline.llm.textbytes import BASES, LOWER, SpanHasher, code_points, line_spans, text_slices, trimmed

LEAST_CHARACTERS = 20
LEAST_DOCUMENTS = 3
# A line with more than this share of all suspected lines is joined by broadcast. There are fewer
# such lines than one over the share, however large the corpus is.
FREQUENT_SHARE = 0.001
# Bytes of text for each line that counts, about; the size of the filter follows from it.
LINE_BYTES = 50


def line_keys(data: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Starts, ends and text numbers of all lines, two hashes of their keys, and which keys count."""
    starts, ends, rows = line_spans(data, bounds)
    first, last = trimmed(data, starts, ends)
    lower = LOWER[data]
    return (starts, ends, rows, SpanHasher(lower)(first, last), SpanHasher(lower, BASES[1])(first, last),
            code_points(data, first, last) >= least)


def drop_shared_lines(docs: DataFrame, least_characters: int = LEAST_CHARACTERS, least_documents: int = LEAST_DOCUMENTS,
                      id_column: str = "doc_id", text_column: str = "text", row_column: str | None = None) -> DataFrame:
    """``docs`` with shared lines taken out of the text, and ``n_lines`` and ``n_dropped`` added.

    A line's key is the line without outer white space and with A-Z in lower case. Keys of at
    least ``least_characters`` characters in at least ``least_documents`` documents stay only in
    the document with the largest id. Rows that share an id are one document. Rows without an id
    neither count nor lose lines. If ``row_column`` names a key of the rows, every row is a document
    of its own instead, with or without an id, and the key decides between equal ids. A null text becomes empty. Columns named ``n_lines`` or
    ``n_dropped`` are replaced; all others stay as they are.
    """
    docs = docs.drop("n_lines", "n_dropped")
    document = F.col(id_column).cast("long")
    if row_column:
        document = F.struct(document.alias("id"), F.col(row_column).cast("long").alias("row"))
    known = docs.select(document.alias("doc"), F.col(text_column).alias("text")).filter("doc is not null")

    def document_keys(column: pa.Array) -> Iterator[np.ndarray]:
        """The distinct keys of each document; a hash stands for its key here."""
        for _, _, data, bounds in text_slices(column):
            _, _, rows, key, _, counts = line_keys(data, bounds, least_characters)
            order = np.lexsort((key[counts], rows[counts]))
            key, rows = key[counts][order], rows[counts][order]
            yield key[np.concatenate((np.ones(1, bool), (key[1:] != key[:-1]) | (rows[1:] != rows[:-1])))[:len(key)]]

    repeated = docs.sparkSession.sparkContext.broadcast(find_repeats(
        known.select("text"), document_keys, column_bytes(known, "text") // LINE_BYTES))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, data, bounds in text_slices(batch.column(1)):
                _, _, rows, key, check, counts = line_keys(data, bounds, least_characters)
                at = np.flatnonzero(counts)
                at = at[repeated.value.passes(key[at])]
                at = at[np.lexsort((check[at], key[at], rows[at]))]
                same = (rows[at][1:] == rows[at][:-1]) & (key[at][1:] == key[at][:-1]) & (check[at][1:] == check[at][:-1])
                at = at[np.concatenate((np.ones(1, bool), ~same))[:len(at)]]  # a line counts once in a document
                yield record_batch(key=pa.array(key[at].view(np.int64)), check=pa.array(check[at].view(np.int64)),
                                   doc=batch.column(0).take(pa.array(rows[at] + a)))

    found = stored(known.select("doc", "text").mapInArrow(suspects, f"key long, `check` long, doc {known.schema['doc'].dataType.simpleString()}"), "suspected-lines")
    line = ["key", "check"]
    shared = stored(found.distinct().groupBy(*line).agg(F.count("doc").alias("n"), F.max("doc").alias("keeper"))
                    .filter(F.col("n") >= least_documents), "shared-lines")
    is_frequent = F.col("n") > found.count() * FREQUENT_SHARE
    frequent = F.broadcast(shared.filter(is_frequent).drop("n"))
    placed = found.join(frequent, line).unionByName(
        found.join(frequent, line, "left_anti").join(shared.filter(~is_frequent).drop("n"), line))
    dropped = (placed.filter(F.col("doc") < F.col("keeper"))
               .groupBy("doc").agg(F.collect_set(F.struct("key", "check")).alias("_dropped")).withColumnRenamed("doc", "_doc"))
    joined = docs.join(dropped, document == F.col("_doc"), "left").drop("_doc")
    place = docs.columns.index(text_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, gone = [], [], []
            for a, b, data, bounds in text_slices(batch.column(place)):
                starts, ends, rows, key, check, counts = line_keys(data, bounds, least_characters)
                drop = np.zeros(len(starts), bool)
                edge = np.searchsorted(rows, np.arange(b - a + 1))
                raw = data.tobytes()
                for row, lines_gone in enumerate(batch.column(len(batch.columns) - 1).slice(a, b - a)):
                    i, j = edge[row], edge[row + 1]
                    if lines_gone.is_valid:
                        drop[i:j] = counts[i:j]
                        for name, hashes in (("key", key), ("check", check)):
                            drop[i:j] &= np.isin(hashes[i:j], lines_gone.values.field(name).to_numpy().view(np.uint64))
                        texts.append(b"\n".join([raw[starts[n]:ends[n]] for n in range(i, j) if not drop[n]]))
                    else:
                        texts.append(raw[bounds[row]:bounds[row + 1]])
                lines.append(np.diff(edge))
                gone.append(np.bincount(rows[drop], minlength=b - a))
            if texts:
                columns = batch.columns[:-1]
                columns[place] = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(lines)), pa.array(np.concatenate(gone))],
                                                 names=[*batch.schema.names[:-1], "n_lines", "n_dropped"])

    return joined.mapInArrow(cut, docs.schema.add("n_lines", "long").add("n_dropped", "long"))


def shared_lines_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts of every document of the corpus and a checksum of what is left of its text."""
    return drop_shared_lines(table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
