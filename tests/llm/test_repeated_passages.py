import random
import re

from citelink.llm.repeated_passages import remove_repeated_passages


def by_hand(rows, window):
    """Judge each window against all earlier ones, one after the other."""
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - window + 1):
            found = tuple(words[at:at + window])
            if found in seen:
                gone.update(range(at, at + window))
            seen.add(found)
        out.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def result(docs, **options):
    return sorted((tuple(r) for r in remove_repeated_passages(docs, **options).collect()), key=repr)


def test_equals_comparison_of_all_windows(documents):
    pick = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(i, " ".join(pick.choice("abcd") + pick.choice("xy") for _ in range(pick.randrange(0, 60)))) for i in range(60)]
    rows += [(100 + i, f"start{i} {passage}\n end{i}") for i in range(5)]
    rows += [(200, "same " * 50), (201, "same\t" * 25), (202, None), (203, ""), (204, " \n "), (205, "é ü " * 22)]
    rows += [(300, passage), (300, passage), (None, passage), (301, "long " + "w%d " * 3 % (1, 2, 3) * 4000)]
    docs = documents(*rows).repartition(3)
    assert result(docs, window=5) == by_hand(rows, 5)
    assert result(docs) == by_hand(rows, 20)


def test_empty_table_and_extra_columns(documents):
    assert result(documents(columns="doc_id long, text string")) == []
    docs = documents((1, "a b", "x", 3), (2, None, "y", 4), columns="doc_id long, text string, chunk string, key int")
    assert result(docs) == [(1, 2, 0, "a b"), (2, 0, 0, "")]
