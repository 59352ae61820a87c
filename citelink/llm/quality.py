"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit for each failed rule. Policies are sets of rules under a version name:
applying one, or asking what a policy would do without one of its rules, is a
bitwise test on the ledger and never reads the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Bit of each rule, and the condition on the measurements under which a document fails it.
RULES: dict[str, tuple[int, str]] = {
    "few_words": (0, "n_words < 20"),
    "repeated_words": (1, "100 * n_repeat_words > 30 * n_words"),
    "many_symbols": (2, "10 * n_symbols > word_chars"),
    "repeated_lines": (3, "2 * n_dup_lines > n_lines"),
    "short_words": (4, "word_chars < 2 * n_words"),
    "long_words": (5, "word_chars > 25 * n_words"),
}

#: Rules that reject a document, by version of the policy.
POLICIES: dict[str, tuple[str, ...]] = {
    "1": ("few_words", "repeated_words"),
    "2": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "short_words", "long_words"),
}


def _mask(policy: str) -> int:
    return sum(1 << RULES[rule][0] for rule in POLICIES[policy])


def _repeated_words(words: str, hashes: str) -> Column:
    """Words in windows that occur twice or more.

    Few texts repeat a window at all: only if two windows share a hash are the
    windows themselves sorted, which brings equal ones together.
    """
    at = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = F.sort_array(F.transform(at, lambda i: F.struct(F.array_join(F.slice(words, i + 1, WINDOW), " ").alias("text"), i.alias("at"))))
    near = lambda all_, i, by: F.coalesce(F.get(all_, i + by)["text"] == F.get(all_, i)["text"], F.lit(False))
    # positions of repeated windows in ascending order; each covers WINDOW words, or as many as lie before the next one
    places = lambda all_: F.sort_array(F.transform(F.filter(F.transform(all_, lambda x, i: F.when(near(all_, i, -1) | near(all_, i, 1), x["at"])), lambda p: p.isNotNull()), lambda p: p))
    covered = lambda found: F.aggregate(F.transform(found, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(found, i + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    bound = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)  # evaluates the value once
    count = bound(windows, lambda all_: bound(places(all_), covered))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), count).otherwise(0).cast("long")


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure every whole text once and note which rules it fails.

    Returns the key, the measurements and ``failed``, the bits of failed rules.
    A null or empty text has no words and fails ``few_words``. Each input row
    gives one row, so repeated rows stay. Columns other than key and text are
    not read.
    """
    filled = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = filled.select(
        key, (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", f"[{SPACES}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"))
    hashed = split.withColumn("hashes", F.when(F.size("words") > WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))))).otherwise(F.array().cast("array<bigint>")))
    # a filter on the result is not pushed through a generator, where it would measure every text again for each use
    measured = hashed.select(key, F.inline(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), _repeated_words("words", "hashes").alias("n_repeat_words")))))
    bits = [F.when(F.expr(fails), 1 << bit).otherwise(0) for bit, fails in RULES.values()]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a document fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str, failed: str = "failed") -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects."""
    combinations = ledger.groupBy(failed).count()
    own = F.col(failed).bitwiseAND(F.lit(_mask(policy)))
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << RULES[rule][0]).cast("long").alias("bit")) for rule in POLICIES[policy])))
    rows = combinations.select(own.alias("own"), "count", rules.alias("r")).select("own", "count", "r.rule", "r.bit")
    hit = lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0))
    return rows.groupBy("rule").agg(hit(F.col("own").bitwiseAND(F.col("bit")) != 0).alias("fail"), hit(F.col("own") == F.col("bit")).alias("fail_only_this"))
