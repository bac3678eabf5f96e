"""Token ids, packing, counts and files against encoding whole texts with the library."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import token_files
from ledgerline.llm.encoding import encoder, tokenizer_path
from ledgerline.llm.token_counts import allocate_tokens, count_section_tokens
from ledgerline.llm.token_packing import best_fit, empty_by_exchange, least_return, pack_documents


def library(name):
    found = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encoded_apart_give_the_ids_of_the_whole_text(name, rows):
    chosen, whole = random.Random(3), library(name)
    made = ["".join(chosen.choices("ab ,.'s\n\t é1Σİ\x1c 　", k=chosen.randint(0, 14))) for _ in range(3000)]
    made += [f"{a}{token}{b}" for token in ("<|endoftext|>", "<|startoftext|>") for a in ("", "one ", "x\n") for b in ("", " two", "É y")]
    for text in [*made, *(text or "" for _, text in rows)]:
        assert np.frombuffer(encoder(tokenizer_path(name)).encode(text), "<u4").tolist() == whole(text), text


def test_packing_keeps_every_token_once(documents, no_documents, rows):
    path, whole = tokenizer_path("byte_bpe_50k.json"), library("byte_bpe_50k.json")
    pieces = pack_documents(documents, path, capacity=64).toPandas()
    want = sorted(zlib.crc32(np.array(ids[a:b], "<u4").tobytes()) for _, text in rows for ids in [whole(text) + [2]]
                  for first in [(len(ids) - 1) % 64 + 1] for a, b in zip([0, *range(first, len(ids), 64)], range(first, len(ids) + 1, 64)))
    assert sorted(pieces.ids_crc32) == want
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert held.length.sum() <= 64 and held.offset.tolist() == [0, *held.length.cumsum()[:-1]]
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 64) + 2
    assert pack_documents(no_documents, path).count() == 0


def test_exchanges_are_found_among_all_pieces():
    chosen = random.Random(5)
    for _ in range(300):
        bins = [sorted((chosen.randint(1, 30) for _ in range(chosen.randint(0, 9))), reverse=True) for _ in range(4)]
        rooms, size = [chosen.randint(0, 6) for _ in bins], chosen.randint(1, 40)
        lengths = [n for b in bins for n in b]
        numbers = iter(range(len(lengths)))
        found = least_return([[next(numbers) for _ in b] for b in bins], lengths, rooms, size)
        sums = [sum(some) for b, room in zip(bins, rooms) for k in (1, 2) for some in combinations(b, k) if size - room <= sum(some) < size]
        assert (sum(bins[found[0]][c] for c in found[1]) if found else None) == min(sums, default=None)


def test_the_search_keeps_all_pieces_and_needs_few_sequences():
    chosen = random.Random(6)
    lengths = [chosen.choice((7, 90, 333, 400, 512, 1000)) + chosen.randint(0, 9) for _ in range(2000)]
    bins = empty_by_exchange(best_fit(lengths, 1024), lengths, 1024)
    assert sorted(i for b in bins for i in b) == list(range(2000)) and all(sum(lengths[i] for i in b) <= 1024 for b in bins)
    assert len(bins) <= len(best_fit(lengths, 1024))


def test_section_counts_add_up(documents, no_documents, rows):
    path, whole = tokenizer_path("byte_bpe_50k.json"), library("byte_bpe_50k.json")
    counts = count_section_tokens(documents, path).toPandas()
    assert counts.n_tokens.sum() == sum(len(whole(text)) for _, text in rows)
    assert counts.n_bytes.sum() == sum(len((text or "").encode()) for _, text in rows)
    assert len(counts) == sum((text or "").count("\n") + 1 for _, text in rows)
    assert count_section_tokens(no_documents, path).count() == 0


def test_added_tokens_count_where_they_stand(spark):
    docs = spark.createDataFrame([(1, "one\ntwo <|endoftext|>\nthree")], "doc_id long, text string")
    counts = count_section_tokens(docs, tokenizer_path("byte_bpe_50k.json")).orderBy("section").collect()
    assert [r.n_tokens for r in counts] == [2, 4, 1]  # "two", " ", the added token and the line feed


def test_a_crossing_token_belongs_to_the_larger_share():
    tokens, crossing = allocate_tokens(np.array([3, 7, 9, 12]), np.array([4, 8, 12]))
    assert tokens.tolist() == [1, 2, 1] and crossing.tolist() == [0, 2, 0]


def test_grammar_files_give_back_all_documents(spark, documents, no_documents, rows, tmp_path):
    path, whole = tokenizer_path("word_bpe_49k.json"), library("word_bpe_49k.json")
    token_files.write_token_files(documents, path, f"{tmp_path}/ids")
    got = token_files.read_token_files(spark, f"{tmp_path}/ids").toPandas().sort_values("start")
    want = [(doc, ids) for doc, text in rows for ids in [whole(text) + [1]]]
    assert sorted(got.ids_crc32) == sorted(zlib.crc32(np.array(ids, "<u4").tobytes()) for _, ids in want)
    assert got.start.tolist() == [0, *got.n_tokens.cumsum()[:-1]] and got.doc_id.fillna(-1).is_monotonic_increasing
    token_files.write_token_files(no_documents, path, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_any_run_of_tokens_can_be_read():
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.tile(rng.integers(2, 40, 60), 30), rng.integers(2, 9, 3000), np.full(50, 7)])
    ends = np.array([700, 701, 3000, len(ids)])
    symbols, rules, rounds, lengths, per_document = token_files.compress(ids, ends)
    assert len(rules) and len(symbols) < len(ids) / 2 and per_document.sum() == len(symbols)
    shard = {"symbols": symbols.tobytes(), "rules": rules.tobytes(), "rule_rounds": rounds, "rule_lengths": lengths.tobytes()}
    for start, count in ((0, len(ids)), (699, 3), (1234, 567), (len(ids) - 1, 1)):
        assert token_files.read_tokens(shard, start, count).tolist() == ids[start:start + count].tolist()


def test_no_frequent_pair_is_left_without_a_rule():
    passage, hot = np.random.default_rng(2).permutation(np.arange(100, 356)), np.full(20_000, 7)
    ids = np.concatenate([np.tile(passage, 20), hot])
    symbols, rules, rounds, lengths, _ = token_files.compress(ids, np.array([len(ids)]))
    pairs = np.unique(np.stack((symbols[:-1], symbols[1:])), axis=1, return_counts=True)[1]
    assert pairs.max() < token_files.LEAST_REPEATS and lengths.max() > 16
    assert token_files.expand(symbols, rules, rounds).tolist() == ids.tolist()
