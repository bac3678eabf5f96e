"""Token counts of the sections of documents, from one encoding of the whole document.

Encoding sections apart gives other tokens than training will see. Here each document is
encoded once, every token's byte span follows from the lengths of the tokens, and the spans are
joined with the spans of the sections. A token that crosses a boundary counts for the section
that holds most of its bytes, the earlier one if they hold equally many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.encoding import encoder, token_byte_lengths, tokenizer_path
from ledgerline.llm.frames import record_batch, table

COUNTS = "doc_id long, section int, start_byte long, n_bytes long, n_tokens long, n_crossing long"


def allocate_tokens(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them cross its boundary.

    Both arguments are ascending end positions of spans that cover the same text without gaps.
    """
    token_starts = np.concatenate(([0], token_ends))[:-1]
    first = np.searchsorted(section_ends, token_starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    owner, crossing = first.copy(), np.flatnonzero(first != last)
    for token in crossing:
        bounds = np.clip(section_ends[first[token]:last[token] + 1], None, token_ends[token])
        owner[token] += int(np.argmax(np.diff(bounds, prepend=token_starts[token])))
    return (np.bincount(owner, minlength=len(section_ends)),
            np.bincount(owner[crossing], minlength=len(section_ends)))


def count_section_tokens(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per line of every document with the tokens it holds; a line has its line feed.

    The counts of a document add up to the tokens of its whole text. A null or empty text has
    one empty section without tokens.
    """
    lengths = token_byte_lengths(path)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                ends = np.cumsum([len(line.encode()) for line in text.split("\n")]) + np.arange(1, text.count("\n") + 2)
                ends[-1] -= 1
                tokens, crossing = allocate_tokens(np.cumsum(lengths[np.frombuffer(encode(text), "<u4")]), ends)
                found.append((doc, ends, tokens, crossing))
            if not found:
                continue
            each = [len(ends) for _, ends, _, _ in found]
            starts = np.concatenate([np.concatenate(([0], ends[:-1])) for _, ends, _, _ in found])
            yield record_batch(
                doc_id=pa.array([doc for doc, *_ in found], pa.int64()).take(pa.array(np.repeat(np.arange(len(each)), each))),
                section=pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in each])),
                start_byte=pa.array(starts),
                n_bytes=pa.array(np.concatenate([ends for _, ends, _, _ in found]) - starts),
                n_tokens=pa.array(np.concatenate([t for _, _, t, _ in found])),
                n_crossing=pa.array(np.concatenate([c for _, _, _, c in found])))

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(counts, COUNTS)


def section_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line of every document of the corpus."""
    return count_section_tokens(table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
