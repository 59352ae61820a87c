import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from citelink.llm import decontamination
from citelink.llm.decontamination import find_test_items


@pytest.fixture()
def benchmark(spark):
    pick = random.Random(4)
    word = lambda: f"{pick.choice(['the', 'of', 'in'])}" if pick.random() < 0.4 else f"w{pick.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(pick.randrange(15, 60))) + "? " + " ".join(word() for _ in range(6)) + ".") for i in range(80)]
    items.append((80, " ".join(f"long{i}" for i in range(400))))
    return items, spark.createDataFrame([(*x, "y") for x in items + [(90, None), (91, ""), (None, "no id"), items[3]]], "item_id long, text string, key string")


def test_finds_items_and_leaves_others_alone(documents, benchmark):
    pick = random.Random(8)
    items, table = benchmark
    prose = lambda n: " ".join(pick.choice(["the", "of", "in", f"w{pick.randrange(3000)}"]) for _ in range(n))
    rows = [(i, prose(pick.randrange(0, 400))) for i in range(200)]
    rows += [(1000 + i, f"{prose(pick.randrange(150))} {text.upper()}\n{prose(pick.randrange(150))}") for i, text in items]
    rows += [(5000, None), (5001, ""), (1003, rows[203][1]), (6000, prose(60_000) + " " + items[7][1])]
    found = find_test_items(documents(*[(*r, 0) for r in rows], columns="doc_id long, text string, item int"), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted([*((1000 + i, i) for i, _ in items), (1003, 3), (6000, 7)])
    assert all(r.item_overlap == 1 and r.question_overlap == 1 and r.answer_overlap == 1 for r in found if r.item_id < 80)


def test_full_question_without_its_long_answer(spark, documents):
    question, answer = " ".join(f"q{i}" for i in range(12)), " ".join(f"a{i}" for i in range(40))
    table = spark.createDataFrame([(1, f"{question}? {answer}.")], "item_id long, text string")
    found = find_test_items(documents((1, f"some words {question} and more"), (2, f"some words {question[:-8]} and more"), columns="doc_id long, text string"), table).collect()
    assert [(r.doc_id, r.question_overlap, r.answer_overlap) for r in found] == [(1, 1, 0)]


def test_split_index_and_empty_tables(spark, documents, benchmark):
    items, table = benchmark
    docs = documents((1, items[5][1]), (2, items[70][1]))
    pairs = lambda **more: sorted((r.doc_id, r.item_id) for r in find_test_items(docs, table, **more).collect())
    assert pairs() == pairs(index_bytes=5000) == [(1, 5), (2, 70)]
    assert find_test_items(documents(columns="doc_id long, text string"), table).collect() == []
    assert find_test_items(docs, table.limit(0)).collect() == []


def plain_scores(items, text):
    """BM25 of every entry against every passage of one text, word by word."""
    split = lambda x: re.sub(r"[!-/:-@\[-`{-~]", " ", x).lower().split()
    entries = []
    for i, item in items:
        hashed = split(item)
        entries += [(i, part.tolist(), 0.5) for part in np.array_split(np.array(hashed), -(-len(hashed) // 48))]
    whole = len(entries)
    for i, item in items:
        question = split(item[:item.rstrip(" .?!").rfind("?") + 1])
        if 5 <= len(question) < len(split(item)):
            entries.append((i, question[:33], 1))
    known = Counter(w for _, entry, _ in entries[:whole] for w in set(entry))
    mean = sum(len(x[1]) for x in entries[:whole]) / whole
    rarity = {w: math.log(1 + (whole - n + 0.5) / (n + 0.5)) for w, n in known.items()}
    weight = lambda w, entry: rarity[w] * entry.count(w) * 2.2 / (entry.count(w) + 1.2 * (0.25 + 0.75 * len(entry) / mean))
    found, asked = {}, split(text)
    for at in range(0, max(len(asked) - 64, 0) + 32, 32):
        passage = set(asked[at:at + 64])
        for i, entry, need in entries:
            score = sum(weight(w, entry) for w in set(entry) & passage) / sum(weight(w, entry) for w in set(entry))
            if score >= need - 1e-6:
                found[i] = max(score, found.get(i, 0))
    return found


@pytest.mark.parametrize("postings", [1 << 18, 700])
def test_search_equals_scoring_every_item_against_every_passage(monkeypatch, postings):
    monkeypatch.setattr(decontamination, "POSTINGS", postings)
    pick = random.Random(11)
    word = lambda: pick.choice(["the", "of", "in"]) if pick.random() < 0.3 else f"w{int(pick.paretovariate(0.7)) % 900}"
    items = [(i, " ".join(word() for _ in range(pick.randrange(3, 90))) + "? " + " ".join(word() for _ in range(5)) + ".") for i in range(150)]
    texts = []
    for _ in range(60):
        parts = [word() for _ in range(pick.randrange(120))]
        for _, item in pick.sample(items, 3):  # parts of items, with some words left out
            some = item.split()[:pick.randrange(5, 95)]
            parts += [w for w in some if pick.random() < pick.choice([0.6, 0.9, 1])]
        texts.append(" ".join(parts))
    index = decontamination.ItemIndex(*zip(*items), 0.5)
    got = [{} for _ in texts]
    for found in index.search(*decontamination._hashed(pa.array(texts))):
        for document, item, score in zip(*found):
            got[document][items[item][0]] = max(score, got[document].get(items[item][0], 0))
    wanted = [plain_scores(items, text) for text in texts]
    assert sum(map(len, wanted)) > 100
    assert [pytest.approx(x) for x in wanted] == got


def test_many_items_take_little_memory():
    pick = random.Random(2)
    words = [f"w{int(pick.paretovariate(0.5)) % 50_000}" for _ in range(300_000)]
    items = [" ".join(words[i * 40:i * 40 + 40]) for i in range(1600)]
    index, text = decontamination.ItemIndex(range(1600), items, 0.5), decontamination._hashed(pa.array([" ".join(words)]))
    tracemalloc.start()
    found = sum(len(x[0]) for x in index.search(*text))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found >= 1600 and most < 400 << 20


def test_null_keys(documents, benchmark):
    items, table = benchmark
    found = find_test_items(documents((None, items[5][1]), (None, "w1"), columns="doc_id long, text string"), table).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(None, 5)]
