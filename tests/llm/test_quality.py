import random
import re

from citelink.llm import quality


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(inside)


def test_measurements_and_policies(documents):
    pick = random.Random(2)
    texts = [" ".join(pick.choice("ab") for _ in range(n)) for n in (7, 8, 9, 15, 30, 60)]
    texts += [None, "", " \n\t ", "a | b <c> #", "x\ny\nx\n \nx", "one two three four five six seven eight\n" * 3, "é ñ ü 漢字 🙂", "w" * 9000,
              " ".join(map(str, range(3000))), " ".join(map(str, range(300))) + " " + " ".join(map(str, range(50, 300)))]
    rows = [(i, x) for i, x in enumerate(texts)] + [(4, texts[4]), (None, "no key")]
    ledger = quality.rule_ledger(documents(*[(*r, "x", "y") for r in rows], columns="doc_id long, text string, words string, failed string"))
    got = [tuple(r) for r in ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words").collect()]
    assert sorted(got, key=repr) == sorted(((k, *by_hand(x)) for k, x in rows), key=repr)
    kept = {r.doc_id for r in ledger.where(quality.passes("2")).collect()}
    assert kept == {14}


def test_ablations(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed long")
    assert {r[0]: (r[1], r[2]) for r in quality.ablations(ledger, "1").collect()} == {"few_words": (3, 2), "repeated_words": (1, 0)}


def test_stays_native_and_takes_empty_tables(documents):
    ledger = quality.rule_ledger(documents(columns="doc_id long, text string"))
    assert ledger.withColumn("kept", quality.passes("2")).collect() == []
    assert "Python" not in ledger._jdf.queryExecution().toString()
