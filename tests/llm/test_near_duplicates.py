import random
import re
import string

from citelink.llm.components import connected_components
from citelink.llm.near_duplicates import near_duplicate_groups

SMALL = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def by_hand(rows, size):
    """Compare all pairs of documents."""
    sets = []
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(SMALL))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = {key: key for key, _ in rows}
    find = lambda x: x if group[x] == x else find(group[x])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and None not in (rows[i][0], rows[j][0]) and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(rows[i][0]), find(rows[j][0])))
                group[y] = x
    return sorted(((k, len(s), None if k is None else find(k), k is None or find(k) == k) for (k, _), s in zip(rows, sets)), key=repr)


def changed(text, times, pick):
    words = text.split(" ")
    for _ in range(times):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def test_equals_comparison_of_all_pairs(documents):
    pick = random.Random(11)
    text = lambda n: " ".join(f"w{pick.randrange(5000)}" for _ in range(n))
    rows, passage = [], text(60)
    for size, copies, changes in ((200, 40, 5), (120, 25, 4), (60, 8, 2), (30, 6, 1), (400, 10, 15)):
        start = text(size)
        rows += [changed(start, pick.randrange(changes + 1), pick) for _ in range(copies)]
    rows += [f"{text(pick.randrange(30, 120))} {passage}" for _ in range(40)]
    for _ in range(5):  # chains: each text is near the last one only
        step = text(150)
        for _ in range(6):
            rows.append(step)
            step = changed(step, 3, pick)
    rows += [rows[0].upper(), rows[0], None, "", " ", "a b", "A B", "a b c", "b c", "long " * 9000, text(20000)]
    pick.shuffle(rows)
    rows = [(i * 3, x) for i, x in enumerate(rows)] + [(6, rows[2]), (9, "another text of the same document"), (None, rows[0])]
    docs = documents(*[(*r, 1) for r in rows], columns="doc_id long, text string, component_id int")
    got = sorted((tuple(r) for r in near_duplicate_groups(docs, shingle_words=4).collect()), key=repr)
    assert got == by_hand(rows, 4)


def test_shortened_copies_of_short_texts(documents):
    rows = []
    for i in range(1000):  # 40 to 60 shingles, of which the copy has four fifths
        size = 40 + 5 * (i % 5)
        text = [f"w{i}x{j}" for j in range(size + 3)]
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(text[:size * 4 // 5 + 3]))]
    found = near_duplicate_groups(documents(*rows, columns="doc_id long, text string"), shingle_words=4).collect()
    assert [r for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_similar_texts_whose_sketches_differ_by_chance(documents):
    rows = []
    for i in (11054, 27973):  # of the 24 smallest hashes, the shortened copy has only 11
        text = [f"w{i}x{j}" for j in range(253)]
        rows += [(i, " ".join(text)), (i + 1, " ".join(text[:203]))]
    found = near_duplicate_groups(documents(*rows, columns="doc_id long, text string"), shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == {11054: 11054, 11055: 11054, 27973: 27973, 27974: 27973}


def test_empty_table(documents):
    assert near_duplicate_groups(documents(columns="doc_id long, text string")).collect() == []


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    edges = spark.createDataFrame(path[::-1] + [(7, 3), (3, 3), (9, 7), (None, 4), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {3: 3, 7: 3, 9: 3}
