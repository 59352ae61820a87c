import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from citelink.llm import bpe

TEXTS = ["Plain words, don't they?", "", None, " ", "  two  spaces \n\n and\tlines \r\n", "a<|endoftext|> b <|endoftext|>", "señor Grüße œuvre čeština 漢字　かな",
         "nbsp x  y   z \x85 q", "🙂🙃 é ​", "1234 5x67 ---- $$ 'll 's", "x" * 5000, "the of " * 9000, "<|endoftext|>", "\x00 \x1c a \x1f b"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_texts_equal_the_tokenizers_library(documents, tokenizer):
    rows = [(i, x) for i, x in enumerate(TEXTS)] + [(3, "again the of"), (3, "again the of"), (None, "no key")]
    found = bpe.decode(bpe.encode(documents(*rows).coalesce(1))).collect()
    got = sorted((r[0] is None, r[0] or 0, np.frombuffer(r[1], "<u4").tolist(), r[2]) for r in found)
    ids = lambda x: tokenizer.encode(x or "", add_special_tokens=False).ids
    assert got == sorted((k is None, k or 0, ids(x), tokenizer.decode(ids(x), skip_special_tokens=False)) for k, x in rows)


def test_cut_characters_decode_like_the_library(spark, tokenizer):
    ids = tokenizer.encode("漢字", add_special_tokens=False).ids[:-1]
    table = spark.createDataFrame([(1, bytearray(np.array(ids, "<u4").tobytes())), (2, None)], "n int, ids binary")
    assert [r.decoded for r in bpe.decode(table).orderBy("n").collect()] == [tokenizer.decode(ids), ""]


def test_empty_table_and_extra_columns(documents):
    assert bpe.encode(documents(columns="doc_id long, text string")).collect() == []
    docs = documents((1, "a", b"x", "y"), columns="doc_id long, text string, ids binary, chunk string")
    assert bpe.decode(bpe.encode(docs)).collect()[0].decoded == "a"
