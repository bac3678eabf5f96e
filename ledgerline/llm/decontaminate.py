"""Finds short test items inside long documents.

The similarity of a short item and a long document is near zero even if the document holds the
whole item, so both sides can't be sketched alike. Here only items are: they are partitioned by
size, and each keeps the smallest shingle hashes of its MinHash order, so many for its size that
a document holding the required share of the item must hold one of them. Documents are searched
whole for these values, and each hit is verified by exact containment of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import record_batch, stored, table
from ledgerline.llm.textbytes import shingles, text_slices, word_spans

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
# Items, and bytes of their texts, searched for in one pass over the documents. More take more passes.
ITEMS_PER_PASS = 100_000
BYTES_PER_PASS = 1 << 25

MATCHES = "doc_id long, item_id long, item_shingles long, containment double"


class ItemIndex:
    """Sketches of some items by hash value, and their shingles."""

    def __init__(self, items: list[tuple[int, str]], words: int, least: float):
        self.words = words
        self.items, sketches = [], []
        self.sizes = {words}
        for item_id, text in items:
            for _, _, data, bounds in text_slices(pa.array([text or ""])):
                held = np.unique(shingles(data, bounds, words)[0])
                length = len(word_spans(data, bounds)[0])
            if not length:
                continue
            self.sizes.add(min(words, length))  # documents are also cut into the short items' lengths
            size_class = 1 << int(len(held) - 1).bit_length()
            kept = held[:size_class - int(np.ceil(least * size_class)) + 1]
            sketches.append(kept)
            self.items.append((item_id, held, int(np.ceil(round(least * len(held), 6)))))
        values = np.concatenate([np.zeros(0, np.uint64), *sketches])
        order = np.argsort(values, kind="stable")
        self.values = values[order]
        self.owners = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])[order]
        self.marks = np.zeros(1 << 22, bool)
        self.marks[self.values >> np.uint64(42)] = True

    def search(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Row, item, shingles and containment of every match among some texts."""
        found = [shingles(data, bounds, size) for size in sorted(self.sizes)]
        hashes, rows = (np.concatenate(x) for x in zip(*found))
        likely = np.flatnonzero(self.marks[hashes >> np.uint64(42)])
        a, b = (np.searchsorted(self.values, hashes[likely], side) for side in ("left", "right"))
        met = np.flatnonzero(a < b)
        hits = {(int(rows[n]), int(self.owners[k])) for n, i, j in zip(likely[met], a[met], b[met]) for k in range(i, j)}
        texts: dict[int, np.ndarray] = {}
        for row, item in sorted(hits):
            if row not in texts:
                texts = {row: np.concatenate([h[np.searchsorted(r, row):np.searchsorted(r, row, "right")] for h, r in found])}
            item_id, held, needed = self.items[item]
            common = int(np.isin(held, texts[row]).sum())
            if common >= needed:
                yield row, item_id, len(held), common / len(held)


def find_contaminated(docs: DataFrame, items: DataFrame, words: int = SHINGLE_WORDS, least: float = LEAST_CONTAINED,
                      items_per_pass: int = ITEMS_PER_PASS, bytes_per_pass: int = BYTES_PER_PASS, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id") -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``least`` of the shingles.

    An item with fewer than ``words`` words is one shingle; one without words, or null, matches
    nothing. Documents with a null text match nothing; a document without an id is reported with
    a null id. Repeated rows are reported each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    items = items.select(F.col(item_column).cast("long").alias("item_id"), F.col("text"))
    count, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-count // items_per_pass), -(-size // bytes_per_pass))
    found = None
    for n in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect()
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in part], words, least))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, _, data, bounds in text_slices(batch.column(1)):
                    matches = list(index.value.search(data, bounds)) if len(index.value.items) else []
                    if matches:
                        rows, ids, sizes, shares = zip(*matches)
                        yield record_batch(doc_id=batch.column(0).take(pa.array([a + r for r in rows])), item_id=pa.array(ids, pa.int64()),
                                           item_shingles=pa.array(sizes, pa.int64()), containment=pa.array(shares, pa.float64()))

        matched = texts.mapInArrow(search, MATCHES)
        if passes > 1:  # each index goes before the next one comes
            matched = stored(matched, "benchmark-matches")
            index.destroy()
        found = matched if found is None else found.unionByName(matched)
    return found


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of the corpus that hold an item of the benchmark, with the items."""
    return find_contaminated(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
