"""Token files: exact round trips of whole folders, blocks and ranges."""
import zlib

import numpy as np
import pytest

from corpus_rows import ODD_TEXTS, docs, prose, tokenizer_file
from posturelab.llm import queries, token_files
from posturelab.llm.packing import token_ids


def test_symbols_expand_to_the_ids_and_to_any_part_of_them():
    rng = np.random.default_rng(1)
    for _ in range(300):
        ids = rng.integers(0, rng.integers(1, 5), rng.integers(0, 300)).astype("<u4")
        symbols, rules = token_files.compress(ids, 5, least=2, spread=int(rng.integers(1, 70)))
        grammar = token_files.Grammar(5, rules, token_files.Grammar.spans(5, rules))
        assert grammar.expand(symbols).tolist() == ids.tolist()
        if len(ids):
            begin = int(rng.integers(0, len(ids)))
            end = int(rng.integers(begin, len(ids))) + 1
            assert grammar.between(symbols, begin, end).tolist() == ids[begin:end].tolist()
    symbols, rules = token_files.compress(np.zeros(100_000, "<u4"), 5)
    assert len(symbols) + 2 * len(rules) < 100


@pytest.mark.parametrize("block", [50, 1 << 20])
def test_files_give_back_all_documents_in_order(spark, work_dir, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    texts = [*ODD_TEXTS, "<|endoftext|> is plain text", *(prose(i, 40) for i in range(40))]
    table = docs(spark, texts)
    token_files.write(table.repartition(5), tokenizer, f"{work_dir}/files", end_id=2)
    rows = sorted(token_files.read(spark, f"{work_dir}/files").collect())
    slow, every = token_ids(tokenizer).slow, []
    for row, text in zip(rows, texts, strict=True):
        ids = [*slow.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"]) == (len(every), len(ids)) and np.frombuffer(row["ids"], "<u4").tolist() == ids
        every += ids
    for begin, end in [(0, 1), (5, 700), (len(every) - 3, len(every) + 9), (300, len(every))]:
        parts = sorted(token_files.read_range(spark, f"{work_dir}/files", begin, end).collect())
        assert np.frombuffer(b"".join(bytes(p["ids"]) for p in parts), "<u4").tolist() == every[begin:end]
    token_files.write(table.limit(0), tokenizer, f"{work_dir}/none", end_id=2)
    assert token_files.read(spark, f"{work_dir}/none").count() == 0


def test_round_trip_of_a_folder_of_tables(spark, work_dir):
    docs(spark, ODD_TEXTS).write.parquet(f"{work_dir}/documents.parquet")
    slow, start = token_ids(tokenizer_file("byte_bpe_50k.json").decode()).slow, 0
    for row, text in zip(sorted(queries.token_file_round_trip(spark, work_dir).collect()), ODD_TEXTS, strict=True):
        ids = np.array([*slow.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
