import os

import numpy as np
from tokenizers import Tokenizer

from citelink.llm import token_files


def test_code_lengths_are_those_of_a_limited_prefix_code():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144])
    free, limited = (token_files.code_lengths(counts, n) for n in (20, 5))
    assert free.tolist() == [0, 11, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1]
    assert limited.max() == 5 and sum(2.0 ** -int(x) for x in limited if x) == 1


def test_pack_and_unpack():
    rng = np.random.default_rng(3)
    for size in (0, 1, 63, 64, 65, 5000):
        ids = (rng.zipf(1.3, size) % 700).astype(np.uint32)
        code = token_files.Code(token_files.code_lengths(np.bincount(ids, minlength=2)))
        data, offsets = code.pack(ids)
        assert (code.unpack(data, offsets, size) == ids).all()


def test_files_hold_all_ids_in_order(spark, documents, scratch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(i * 7 % 100, f"text {i} " * (i % 9)) for i in range(100)] + [(5, None), (5, "x"), (None, "no key"), (200, "ñ long " * 20000)]
    docs = documents(*[(*r, "x") for r in rows], columns="doc_id long, text string, part string").repartition(3)
    stored = f"{scratch}/docs"
    docs.write.parquet(stored)
    token_files.write_tokens(spark.read.parquet(stored), f"{scratch}/tokens", part_bytes=30_000)
    got = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    at = 0
    for row, (key, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.key, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (key, at, len(ids), ids)
        at += len(ids)


def test_empty_table(spark, documents, scratch):
    token_files.write_tokens(documents(columns="doc_id long, text string"), f"{scratch}/tokens")
    assert token_files.read_tokens(spark, f"{scratch}/tokens").collect() == []
