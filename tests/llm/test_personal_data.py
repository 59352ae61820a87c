import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from citelink.llm import personal_data

# All addresses and numbers here are made up for the test.
CARD = "4316522678525456"


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
    return total % 10 == 0


def by_hand(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, test) in rules.items() for m in re.finditer(pattern, text or "") if test(m)]


def test_patterns_equal_plain_search(documents):
    pick = random.Random(3)
    texts = ["".join(pick.choice(["1", "25", "0", ".", "-", " ", "+", "@", "a", "b.c", "(", "\n", "é", CARD]) for _ in range(60)) for _ in range(400)]
    texts += [None, "", "é a@b.c.d@e.f x@@y.z", f"{CARD[:4]} {CARD[4:8]}-{CARD[8:]}", "001.002.3.0004 1.2.3.4.5.6.7.8", "+1 (555) 010-9999.", "w" * 5000, "plain words " * 9000, "a@b" * 300]
    rows = [(i, x) for i, x in enumerate(texts)] + [(1, texts[1]), (None, texts[2])]
    docs = documents(*[(*r, 0) for r in rows], columns="doc_id long, text string, spans int")
    found = personal_data.find_personal_data(docs, personal_data.train(docs)).collect()
    exact = sorted(((r.doc_id, [tuple(s)[:3] for s in r.spans if s.exact]) for r in found), key=repr)
    assert exact == sorted(((k, by_hand(x)) for k, x in rows), key=repr)


def test_edges_between_similar_numbers():
    texts = ["4316 and 5226 then 4316", "1.2.3.4 or 1.2.3.4", "(743) x 743", "+17435550199 is 7435550199", "12 of 300", "someone@a.example someone@b"]
    found = personal_data.Mentions(pa.array(texts))
    assert [(int(found.row[a]), int(b - a)) for a, b in found.similar] == [(0, 2), (1, 1), (2, 1), (3, 1), (5, 1)]


def test_similar_words_share_their_label(documents):
    pick = random.Random(6)
    prose = lambda n: " ".join(f"w{chr(97 + pick.randrange(26))}" for _ in range(n))
    rows = []
    for i in range(300):
        name = f"user{i}"
        rows.append((i, f"{prose(20)} {name}@mail{i % 7}.example.com {prose(30)} costs {pick.randrange(10, 999)} {prose(5)} {name}@mail{i % 7}.example.com"))
    rows.append((900, f"{prose(9)} someone@mail3.example.com {prose(40)} someone@mail3 {prose(9)}"))
    rows.append((901, f"{prose(9)} in 1999 there were 12 of 300 {prose(40)}"))
    docs = documents(*rows)
    found = {r.doc_id: [(s.kind, s.exact) for s in r.spans] for r in personal_data.find_personal_data(docs, personal_data.train(docs)).collect()}
    assert found[900] == [("email", True), ("email", False)]
    assert found[901] == []


def test_masks_and_empty_table(spark, documents):
    rows = [("a bcdéfghi j", [("ip", 5, 9), ("email", 2, 7)]), ("é12", [("card", 1, 3)]), ("a", []), (None, []), ("", [])]
    table = spark.createDataFrame(rows, "text string, spans array<struct<kind: string, start: int, end: int>>")
    masked = table.select(personal_data.mask(F.col("text"), F.col("spans")))
    assert [r[0] for r in masked.collect()] == ["a [email]i j", "é[card]", "a", None, ""]
    docs = documents(columns="doc_id long, text string")
    assert personal_data.find_personal_data(docs, personal_data.train(docs)).collect() == []
