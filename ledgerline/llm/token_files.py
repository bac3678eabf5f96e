"""Token-id files: grammar-compressed shards with random access.

Documents are written in ascending id order. Each shard holds a few hundred thousand tokens and
its own grammar: round by round the most frequent neighbouring symbols become one new symbol
(Re-Pair), never across the end of a document. A shard stores

* ``doc_ids``, ``doc_tokens``, ``doc_symbols``: each document's id, tokens and symbols;
* ``rules``: two symbols for each new symbol, and ``rule_rounds``: new symbols of each round;
* ``rule_lengths``: tokens that each new symbol stands for;
* ``symbols``: the compressed shard.

All numbers in binary columns are little-endian unsigned 32-bit integers. The files are Parquet,
written and read by Spark on whatever store the session reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.encoding import encoder, tokenizer_path
from ledgerline.llm.frames import record_batch, table
from ledgerline.session import run_folder

DOCUMENT_END = 1
SHARD_TOKENS = 500_000
# A pair must repeat this often in a shard to pay for its rule.
LEAST_REPEATS = 8
# New symbols start here, above the ids of any vocabulary.
FIRST_RULE = 1 << 24

SHARDS = ("part int, shard int, n_tokens long, doc_ids array<long>, doc_tokens array<int>, doc_symbols array<int>, "
          "rules binary, rule_rounds array<int>, rule_lengths binary, symbols binary")


def _symbol_lengths(symbols: np.ndarray, rule_lengths: np.ndarray) -> np.ndarray:
    lengths = np.ones(len(symbols), np.int64)
    new = symbols >= FIRST_RULE
    lengths[new] = rule_lengths[symbols[new] - FIRST_RULE]
    return lengths


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int], np.ndarray, np.ndarray]:
    """Re-Pair over ``ids``, with all frequent pairs of a round replaced together, until none is left.

    ``ends`` has the positions after each document. Returns symbols, rules, rules per round,
    tokens per rule, and each document's number of symbols.
    """
    symbols, last = ids.astype(np.int64), np.zeros(len(ids), bool)
    last[ends - 1] = True
    rules, rounds, lengths = [], [], np.zeros(0, np.int64)
    while len(symbols) > 1:
        pair = (symbols[:-1] << 32) | symbols[1:]
        # Counts by hash first: only pairs that may be frequent are sorted.
        slot = ((pair * -7046029254386353131) >> 44) & 0xFFFFF
        slot[last[:-1]] = 0
        maybe = np.flatnonzero((np.bincount(slot, minlength=1 << 20)[slot] >= LEAST_REPEATS) & ~last[:-1])
        kinds, which, counts = np.unique(pair[maybe], return_inverse=True, return_counts=True)
        frequent = counts >= LEAST_REPEATS
        if not frequent.any():
            break
        at, which = maybe[frequent[which]], which[frequent[which]]
        # Of overlapping pairs, every second one from the left is replaced.
        fresh = np.diff(at, prepend=-9) > 1
        run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        chosen = (np.arange(len(at)) - run_start) % 2 == 0
        at, which = at[chosen], which[chosen]
        number = np.cumsum(frequent) - 1 + FIRST_RULE + sum(rounds)
        symbols[at], last[at] = number[which], last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        made = np.stack((kinds[frequent] >> 32, kinds[frequent] & 0xFFFFFFFF), 1)
        lengths = np.concatenate((lengths, _symbol_lengths(made.ravel(), lengths).reshape(-1, 2).sum(1)))
        rules.append(made)
        rounds.append(len(made))
    return (symbols.astype("<u4"), np.concatenate(rules).astype("<u4") if rules else np.zeros((0, 2), "<u4"), rounds,
            lengths.astype("<u4"), np.diff(np.flatnonzero(last) + 1, prepend=0))


def expand(symbols: np.ndarray, rules: np.ndarray, rounds: list[int]) -> np.ndarray:
    """The tokens of any run of symbols: the rules of each round are undone, the last round first."""
    first = FIRST_RULE + sum(rounds)
    for made in reversed(rounds):
        first -= made
        new = symbols >= first
        at = np.cumsum(1 + new) - 1
        out = np.empty(at[-1] + 1 if len(at) else 0, symbols.dtype)
        out[at[~new]] = symbols[~new]
        pair = rules[symbols[new] - FIRST_RULE]
        out[at[new] - 1], out[at[new]] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def read_tokens(shard: dict, start: int, count: int) -> np.ndarray:
    """``count`` tokens of a shard from token ``start`` on; only the symbols that hold them are expanded."""
    symbols, rules = np.frombuffer(shard["symbols"], "<u4"), np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    ends = np.cumsum(_symbol_lengths(symbols, np.frombuffer(shard["rule_lengths"], "<u4")))
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + count, "left") + 1
    skipped = start - (int(ends[a - 1]) if a else 0)
    return expand(symbols[a:b], rules, shard["rule_rounds"])[skipped:skipped + count]


def write_token_files(docs: DataFrame, path: str, target: str, end_id: int = DOCUMENT_END,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every document (a null text is empty) and write the shards to the folder ``target``.

    Documents without an id come first. Rows that share an id stand next to each other.
    """
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(path).encode, TaskContext.get().partitionId(), 0
        docs_held, ids_held, size = [], [], 0

        def shard() -> pa.RecordBatch:
            counts = np.array([len(x) // 4 for x in ids_held])
            symbols, rules, rounds, lengths, doc_symbols = compress(np.frombuffer(b"".join(ids_held), "<u4"), np.cumsum(counts))
            one = lambda value, kind: pa.array([value], kind)
            return record_batch(
                part=one(part, pa.int32()), shard=one(number, pa.int32()), n_tokens=one(int(counts.sum()), pa.int64()),
                doc_ids=one(docs_held, pa.list_(pa.int64())), doc_tokens=one(counts, pa.list_(pa.int32())),
                doc_symbols=one(doc_symbols, pa.list_(pa.int32())), rules=one(rules.tobytes(), pa.binary()),
                rule_rounds=one(rounds, pa.list_(pa.int32())), rule_lengths=one(lengths.tobytes(), pa.binary()),
                symbols=one(symbols.tobytes(), pa.binary()))

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs_held.append(doc)
                ids_held.append(encode(text.as_py() or "") + end)
                size += len(ids_held[-1]) // 4
                if size >= SHARD_TOKENS:
                    yield shard()
                    docs_held, ids_held, size, number = [], [], 0, number + 1
        if docs_held:
            yield shard()

    (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, SHARDS).write.option("compression", "zstd").parquet(target))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files: its id, its first token's place among all tokens, its number
    of tokens and their checksum, all decoded from the shards."""
    files = spark.read.schema(SHARDS).parquet(folder)
    sizes = files.groupBy("part", "shard").agg(F.sum("n_tokens").alias("n"))
    before = lambda *by: (Window.partitionBy(*by[:-1]) if by[:-1] else Window.partitionBy(F.lit(0))).orderBy(by[-1]).rowsBetween(
        Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before("part")), F.lit(0)).alias("part_start"))
    starts = (sizes.withColumn("shard_start", F.coalesce(F.sum("n").over(before("part", "shard")), F.lit(0)))
              .join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("base")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids = expand(np.frombuffer(shard["symbols"], "<u4"), np.frombuffer(shard["rules"], "<u4").reshape(-1, 2),
                             shard["rule_rounds"])
                ends = np.cumsum(shard["doc_tokens"], dtype=np.int64)
                begins = ends - shard["doc_tokens"]
                yield record_batch(
                    part=pa.array([shard["part"]] * len(ends), pa.int32()), shard=pa.array([shard["shard"]] * len(ends), pa.int32()),
                    doc_id=pa.array(shard["doc_ids"], pa.int64()), begin=pa.array(begins), n_tokens=pa.array(ends - begins),
                    ids_crc32=pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)], pa.int64()))

    read = files.mapInArrow(documents, "part int, shard int, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return read.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("base") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the whole corpus as token files and return what they hold."""
    folder = run_folder(spark, "token-files")
    write_token_files(table(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json"), folder)
    return read_token_files(spark, folder)
