"""Pair text features: attach both papers to each pair and compare their texts.

Orientation matters throughout: the *target* side is compared against the
*source* side (overlap counts count target tokens, the year gap is target
minus source).

Plan shape. The paper table is turned once into a ``TextIndex`` whose ``nodes``
hold one row per paper: title tokens, authors, year, and the abstract's distinct
terms, grouped by how often they occur in it. A term of the vocabulary is given by
its rank there, in two bytes if it is one of the most common; only rare terms are texts.

Each pair row meets its two node rows through equi-joins on the ids, and all
features are computed in the row. Terms are compared as hashed sets, which takes
time in proportion to their number, also in abstracts of thousands of words. What is
shuffled grows with the pairs, not with pairs x terms rows. The source side travels with
the pairs, since it is needed as plain sets, without counts. A paper that occurs in very
many pairs is a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.functions import text as tx
from citelink.operators import tokens
from citelink.session import stored

PAPER_COLUMNS = ["title", "abstract", "authors", "year"]
TEXT_FEATURE_NAMES = ["cosine_similarity", "num_of_same_words_in_title", "num_of_same_words_in_abstract",
                      "have_same_authors", "year_gap"]
_ABSTRACT_FEATURES = {"cosine_similarity", "num_of_same_words_in_abstract"}

#: Terms of an abstract by kind: ranks that fit into two bytes, further ranks, and terms outside the vocabulary.
_KINDS = {"common": "smallint", "known": "int", "rare": "string"}
_LAST_COMMON = 32_767


def _side(df: DataFrame, side: str, cols: list[str]) -> DataFrame:
    return df.select(F.col("paper_id").alias(f"{side}_id"),
                     *[F.col(c).alias(f"{side}_{c}") for c in cols])


def attach_papers(pairs: DataFrame, papers: DataFrame, how: str = "left") -> DataFrame:
    """Attach source_* and target_* paper columns to every pair row.

    ``papers`` is a cleaned paper table (one row per id). With ``how="left"``
    a side without a papers row gets nulls and the row stays; ``"inner"``
    leaves such rows out.
    """
    src = _side(papers, "source", PAPER_COLUMNS)
    tgt = _side(papers, "target", PAPER_COLUMNS)
    out = pairs.join(src, "source_id", how).join(tgt, "target_id", how)
    rest = [c for c in pairs.columns if c not in ("source_id", "target_id")]
    return out.select("source_id", "target_id", *rest,
                      *[f"source_{c}" for c in PAPER_COLUMNS],
                      *[f"target_{c}" for c in PAPER_COLUMNS])


@dataclass
class TextIndex:
    """Per-paper text data the pair features compare (see module docstring)."""
    nodes: DataFrame
    terms: DataFrame
    vocabulary: DataFrame
    term_sets: DataFrame

    def checkpointed(self) -> "TextIndex":
        """The same index with stored nodes, which every pair table reads twice."""
        return replace(self, nodes=stored(self.nodes, "text-index"))


def text_index(papers: DataFrame, vocab_cap: int = tokens.VOCABULARY_CAP) -> TextIndex:
    """Build the ``TextIndex`` of a cleaned paper table."""
    # tokenized once; everything below reads the stored counts
    counts = stored(tokens.term_counts(papers, "abstract"), "term-counts")
    vocab = stored(tokens.vocabulary(counts, vocab_cap), "vocabulary")
    terms = tokens.vocabulary_terms(counts, vocab)
    common = F.col("rank") <= _LAST_COMMON
    by_count = (terms.groupBy("paper_id", "n")
                .agg(F.collect_list(F.when(common, F.col("rank").cast("smallint"))).alias("common"),
                     F.collect_list(F.when(~common, F.col("rank"))).alias("known"),
                     F.collect_list(F.when(F.col("in_vocab") == 0, F.col("term"))).alias("rare")))
    abstracts = (by_count.groupBy("paper_id")
                 .agg(F.collect_list(F.struct("n", *_KINDS)).alias("abstract_terms"),
                      F.sum(F.size("common") + F.size("known")).cast("int").alias("set_size")))
    none = F.array().cast(f"array<struct<n:bigint,{','.join(f'{k}:array<{v}>' for k, v in _KINDS.items())}>>")
    nodes = (papers.select("paper_id", tx.terms(F.col("title")).alias("title_tokens"), "authors", "year")
             .join(abstracts, "paper_id", "left")
             .select("paper_id", "title_tokens", F.coalesce("set_size", F.lit(0)).alias("set_size"),
                     "authors", "year", F.coalesce("abstract_terms", none).alias("abstract_terms")))
    return TextIndex(nodes=nodes, terms=terms, vocabulary=vocab, term_sets=tokens.term_sets(terms))


def _shared(kind: str) -> Column:
    return F.array_intersect(f"target_{kind}", f"source_{kind}")


def _further_occurrences() -> Column:
    """How often shared terms occur again in the target's abstract, after their first occurrence."""
    def again(x: Column) -> Column:
        return (x["n"] - 1) * sum(F.size(F.array_intersect(x[kind], F.col(f"_shared_{kind}"))) for kind in _KINDS)

    return F.aggregate("target_repeated", F.lit(0).cast("bigint"), lambda total, x: total + again(x))


def _shared_count(*kinds: str) -> Column:
    return sum(F.size(f"_shared_{kind}") for kind in kinds)


_ROW_FEATURES = {
    "cosine_similarity": lambda: tx.set_cosine(_shared_count("common", "known"),
                                               F.col("target_set_size"), F.col("source_set_size")),
    "num_of_same_words_in_title": lambda: tx.overlap_count(F.col("target_title_tokens"),
                                                           F.col("source_title_tokens")),
    "num_of_same_words_in_abstract": lambda: (_shared_count(*_KINDS) + _further_occurrences()).cast("int"),
    "have_same_authors": lambda: tx.either_contains(F.col("target_authors"), F.col("source_authors")),
    "year_gap": lambda: (F.col("target_year") - F.col("source_year")).cast("int"),
}


def text_features(pairs: DataFrame, index: TextIndex, features: list[str] | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """The five text features of every pair row whose two papers are known.

    ``pairs`` needs source_id and target_id; other columns are carried along.
    Repeated pair rows give repeated rows; rows naming an unknown paper (or a
    null id) are left out. Further columns of ``index.nodes`` named in ``also`` are
    handed on for both papers, as source_* and target_*.
    """
    names = features or TEXT_FEATURE_NAMES
    # flat sets are compared at once; terms by their number of occurrences only where some occur again
    nodes = index.nodes.withColumns({c: F.flatten(F.col("abstract_terms")[c]) for c in _KINDS}
                                    | {"repeated": F.filter("abstract_terms", lambda x: x["n"] > 1)})
    sides = ["title_tokens", "set_size", "authors", "year", *_KINDS, *also]
    joined = pairs.join(_side(nodes, "source", sides), "source_id").join(_side(nodes, "target", [*sides, "repeated"]), "target_id")
    if _ABSTRACT_FEATURES & set(names):
        joined = joined.withColumns({f"_shared_{kind}": _shared(kind) for kind in _KINDS})
    rest = [c for c in pairs.columns if c not in ("source_id", "target_id")] + [f"{side}_{c}" for side in ("source", "target") for c in also]
    found = joined.select("source_id", "target_id", *rest, F.struct(*[_ROW_FEATURES[n]().alias(n) for n in names]).alias("_features"))
    # unpacked as a generator does it, so that a later filter on features does not compute all of them a second time
    return found.select("source_id", "target_id", *rest, F.inline(F.array("_features")))
