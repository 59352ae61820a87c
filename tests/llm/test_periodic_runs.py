import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from citelink.llm import periodic_runs


def all_runs(text, least_words=6, least_repeats=4):
    """Try every start and period."""
    found = []
    for period in range(1, len(text) // least_repeats + 1):
        start = 0
        while start + period < len(text):
            end = start + period
            while end < len(text) and text[end] == text[end - period]:
                end += 1
            stretch = text[start:end]
            if end - start >= max(least_words, least_repeats * period) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def runs_of(texts, **limits):
    limits = {"least_words": 6, "least_repeats": 4} | limits
    rows = np.cumsum([0, *map(len, texts)])
    found = periodic_runs.runs_of(np.array([x for text in texts for x in text], np.int64), rows, **limits)
    return [[(s - a, length, period) for s, length, period in found.tolist() if a <= s < b] for a, b in zip(rows.tolist(), rows[1:].tolist())]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), max_size=4), st.integers(2, 4), st.integers(1, 9))
def test_equals_trying_every_period(texts, repeats, least):
    assert runs_of(texts, least_words=least, least_repeats=repeats) == [all_runs(x, least, repeats) for x in texts]


def test_equals_trying_every_period_in_repetitive_texts():
    rng = random.Random(5)
    for _ in range(150):
        text = []
        while len(text) < 250:
            part = [rng.randrange(3) for _ in range(rng.choice([1, 2, 3, 5, 8, 13]))]
            text += part * rng.randrange(1, 9) + part[:rng.randrange(len(part) + 1)]
        assert runs_of([text, text[::-1]]) == [all_runs(text), all_runs(text[::-1])]


def test_texts_nulls_and_repeated_rows(documents):
    rows = [(1, "x  a b\ta b a\nb a b c"), (2, None), (2, ""), (3, " \t "), (4, "é " * 5), (4, "é " * 5), (5, "é " * 6), (None, "a b c")]
    found = periodic_runs.find_runs(documents(*rows).repartition(2)).collect()
    got = sorted(((r.key, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=repr)
    assert got == sorted([(1, 10, [(1, 8, 2)], "x a b c"), (2, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 5, [], "é é é é é"),
                          (4, 5, [], "é é é é é"), (5, 6, [(0, 6, 1)], "é"), (None, 3, [], "a b c")], key=repr)


def test_long_text_clashing_columns_and_an_empty_table(documents):
    columns = "doc_id long, text string, key string, runs int"
    row = periodic_runs.find_runs(documents((1, "one two three " * 60000, "x", 1), columns=columns)).first()
    assert [tuple(x) for x in row.runs] == [(0, 180000, 3)] and row.collapsed == "one two three"
    assert periodic_runs.find_runs(documents(columns=columns)).collect() == []
