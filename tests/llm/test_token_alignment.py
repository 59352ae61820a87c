import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from citelink.llm import token_alignment
from citelink.session import stored

TEXTS = ["Plain words, don't they?", "", None, " ", "  two  spaces \n\n and\tlines \r\n", "a<|endoftext|> b <s> </s> <0x0A>", "señor Grüße œuvre čeština 漢字　かな",
         "nbsp x  y   z \x85 q", "🙂🙃 é ​", "1234 5x67 ---- $$ 'll 's", "x" * 5000, "the of " * 9000, "odd ▁ sign", "▁", "\x00 \x1c a \x1f b", "a    b     c", "Plain words, don't they?"]


@pytest.fixture(scope="module")
def sides():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def tokens_of(text, sides):
    """(ids, end bytes) of both sides, token by token; two empty sides if their bytes differ from the text."""
    a, b = sides
    letters = {chr(i): i for i in (*range(33, 127), *range(161, 173), *range(174, 256))}
    letters |= {chr(256 + n): i for n, i in enumerate(i for i in range(256) if chr(i) not in letters)}
    encoded = a.encode(" " + text, add_special_tokens=False)
    spelled = [[(i, bytes(letters[c] for c in piece)) for i, piece in zip(encoded.ids, encoded.tokens)],
               [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]]
    if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in spelled):
        return [], []
    out = []
    for side in spelled:
        end, found = 0, []
        for i, piece in side:
            found.append((i, end, end + len(piece)))
            end += len(piece)
        out.append(found)
    return out


def expected(texts, sides):
    rows, linked = [], []
    for text in texts:
        a, b = tokens_of(text or "", sides)
        links, at = [], 0
        for i, start, end in a:
            while b[at][2] <= start:
                at += 1
            here = at
            while here < len(b) and b[here][1] < end:
                links.append((i, b[here][0]))
                here += 1
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = [",".join(str(i) for i, _, end in a if low < end <= high) + "|" + ",".join(str(i) for i, _, end in b if low < end <= high)
                  for low, high in zip([0, *cuts], cuts)] if len(a) < 6000 else None
        linked.append(links)
        rows.append((len(a), len(b), len(cuts), len(links), groups and ";".join(groups)))
    counts = Counter(x for links in linked for x in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [(*row, sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links)) for row, links in zip(rows, linked)]


def test_equals_a_comparison_of_all_token_ranges(documents, sides, monkeypatch):
    monkeypatch.setattr(token_alignment, "STRETCH_BYTES", 300)
    docs = documents(*enumerate(TEXTS)).repartition(3)
    found = token_alignment.count_links(stored(token_alignment.align(docs), "alignment")).orderBy("key").collect()
    for row, text, wanted in zip(found, TEXTS, expected(TEXTS, sides), strict=True):
        got = (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups if wanted[4] is not None else None, row.n_best, row.count_sum)
        assert got == (*wanted[:4], wanted[4] or ("" if wanted[4] is not None else None), *wanted[5:]), text


def test_null_keys_extra_columns_and_an_empty_table(documents):
    columns = "doc_id long, text string, key string, pairs string, stretch int"
    found = token_alignment.count_links(stored(token_alignment.align(documents((None, "a b", "x", "y", 1), (7, None, None, None, None), columns=columns)), "alignment"))
    assert sorted((r.key is None, r.n_links, r.count_sum) for r in found.collect()) == [(False, 0, 0), (True, 2, 2)]
    assert token_alignment.count_links(stored(token_alignment.align(documents(columns=columns)), "alignment")).collect() == []
