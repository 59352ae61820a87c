"""Fingerprints of texts that add up: the hash of a multiset of paragraphs.

Each paragraph (line) is hashed to a wide vector, and a text's fingerprint is the
sum of its paragraphs' vectors, each number modulo a power of two. So the order of
the paragraphs does not matter, and a paragraph can be added or taken away without
reading the rest of the text. A fingerprint has

* ``total``: four sums of 32 bits over whole paragraphs; they decide equality, and
* ``sketch``: 120 sums of single bits over the paragraphs' parts of at most four words,
  and the number of parts; texts with common parts have correlated sums, which tells
  how alike they are.

All functions are column expressions without any Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to four words of one line.
PART = r"\S++(?:[^\S\n]++\S++){0,3}+"

#: Four lanes share a long. Each has 14 bits, and one more for the carry of an addition.
LANE_BITS = 14
SHIFTS = [0, 15, 30, 45]
ONES = sum(1 << s for s in SHIFTS)
LANES = ONES * ((1 << LANE_BITS) - 1)
WORD = (1 << 32) - 1


def _hashes(parts: Column) -> Column:
    return F.transform(parts, lambda x: F.struct(F.xxhash64(x).alias("h0"), F.xxhash64(x, F.lit(1)).alias("h1")))


def _sums(parts: Column, pick: list, mask: int, finish: Callable[[Column, Column], Column]) -> Column:
    """Add up numbers picked from each part's hashes, modulo the mask, and count the parts."""
    names = [f"s{i}" for i in range(len(pick))]
    zero = F.struct(*(F.lit(0).cast("long").alias(x) for x in ("parts", *names)))
    return F.aggregate(_hashes(parts), zero, lambda sums, x: F.struct(
        (sums["parts"] + 1).alias("parts"), *((sums[name] + get(x)).bitwiseAND(F.lit(mask)).alias(name) for name, get in zip(names, pick))),
        lambda sums: finish(F.array(*(sums[name] for name in names)), sums["parts"]))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null counts as an empty text, which is one empty paragraph."""
    text = F.coalesce(text, F.lit(""))
    halves = [lambda x, h=h, s=s: F.shiftrightunsigned(x[h], s).bitwiseAND(F.lit(WORD)) for h in ("h0", "h1") for s in (0, 32)]
    bits = [lambda x, h=h, s=s: F.shiftrightunsigned(x[h], s).bitwiseAND(F.lit(ONES)) for h in ("h0", "h1") for s in range(15)]
    return F.struct(_sums(F.split(text, "\n"), halves, WORD, lambda sums, _: sums).alias("total"),
                    _sums(F.regexp_extract_all(text, F.lit(PART), F.lit(0)), bits, LANES,
                          lambda sums, parts: F.struct(sums.alias("lanes"), parts.alias("parts"))).alias("sketch"))


def _combined(one: Column, other: Column, total: Callable, lane: Callable, parts: Column) -> Column:
    return F.struct(F.zip_with(one["total"], other["total"], lambda x, y: total(x, y).bitwiseAND(F.lit(WORD))).alias("total"),
                    F.struct(F.zip_with(one["sketch"]["lanes"], other["sketch"]["lanes"], lambda x, y: lane(x, y).bitwiseAND(F.lit(LANES))).alias("lanes"),
                             parts.alias("parts")).alias("sketch"))


def add(one: Column, other: Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    return _combined(one, other, lambda x, y: x + y, lambda x, y: x + y, one["sketch"]["parts"] + other["sketch"]["parts"])


def remove(one: Column, other: Column) -> Column:
    """The fingerprint of a text without some of its paragraphs, given theirs."""
    return _combined(one, other, lambda x, y: x - y, lambda x, y: x + F.lit(ONES << LANE_BITS) - y, one["sketch"]["parts"] - other["sketch"]["parts"])


def written(found: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits; equal if and only if the fingerprints are."""
    return F.lower(F.array_join(F.transform(F.concat(found["total"], F.array(found["sketch"]["parts"]), found["sketch"]["lanes"]), lambda x: F.hex(x)), "-"))


def _signed(found: Column) -> Column:
    """Each lane as the number of parts with a one less those with a zero."""
    def lane(x: Column, shift: int) -> Column:
        ones = F.shiftrightunsigned(x, shift).bitwiseAND(F.lit((1 << LANE_BITS) - 1))
        turn = 1 << LANE_BITS
        return (2 * ones - found["sketch"]["parts"] + turn).bitwiseAND(F.lit(2 * turn - 1)) - turn

    return F.flatten(F.transform(found["sketch"]["lanes"], lambda x: F.array(*(lane(x, s) for s in SHIFTS))))


def _product(one: Column, other: Column) -> Column:
    return F.aggregate(F.zip_with(one, other, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def likeness(rows: DataFrame, one: str, other: str, name: str) -> DataFrame:
    """Add the column ``name``: how much of two texts is common, estimated from their fingerprint columns.

    From 0 (nothing) to 1 (equal), about twice the common parts over all parts of
    both, with a standard error below 0.1. Texts without any part are alike only if they are equal.
    """
    x, y = f"{name}_x", f"{name}_y"
    signed = rows.withColumns({x: _signed(F.col(one)), y: _signed(F.col(other))})
    size = _product(F.col(x), F.col(x)) + _product(F.col(y), F.col(y))
    common = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.try_divide(2.0 * _product(F.col(x), F.col(y)), size), F.lit(0.0))))
    return signed.withColumn(name, F.when(F.col(one) == F.col(other), 1.0).otherwise(common)).drop(x, y)
