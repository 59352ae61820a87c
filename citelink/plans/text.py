"""Named queries on paper texts and pair text features.

Each query takes (spark, tables_dir) and returns a DataFrame; the ``*_SQL``
constant beside it is the query's reference SQL over views named after the
input tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.functions import text as tx
from citelink.operators import labels, pair_features, tokens
from citelink.plans import sql, tables
from citelink.session import scratch_path, stored

log = logging.getLogger("citelink.queries")


def clean_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One filled row per paper id: placeholders for missing texts, year 0 when missing."""
    return tables.clean_papers(spark, tables_dir)


CLEAN_PAPERS_SQL = "with " + sql.CLEAN_PAPERS + "\nselect * from clean_papers"


def tokenize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-word-filtered lower-case title tokens per paper, with the raw token count."""
    return tokens.tokenized(tables.clean_papers(spark, tables_dir), "title")


TOKENIZE_TITLES_SQL = ("with " + sql.CLEAN_PAPERS + f"""
select paper_id, len({sql.raw_tokens_sql('title')})::int as raw_count, {sql.terms_sql('title')} as tokens
from clean_papers""")


def tokenize_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-word-filtered lower-case abstract tokens per paper, with the raw token count."""
    return tokens.tokenized(tables.clean_papers(spark, tables_dir), "abstract")


TOKENIZE_ABSTRACTS_SQL = ("with " + sql.CLEAN_PAPERS + f"""
select paper_id, len({sql.raw_tokens_sql('abstract')})::int as raw_count, {sql.terms_sql('abstract')} as tokens
from clean_papers""")


def vocabulary_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abstract vocabulary: terms by total occurrences, capped, with paper counts and rank."""
    counts = tokens.term_counts(tables.clean_papers(spark, tables_dir), "abstract")
    return tokens.vocabulary(counts).select("term", "occurrences", "papers", "rank")


VOCABULARY_TOP_SQL = ("with " + sql.CLEAN_PAPERS + f""",
abs_terms as (select paper_id, unnest({sql.terms_sql('abstract')}) as term from clean_papers)
select term, occurrences, papers, rank from (
  select term, count(*)::bigint as occurrences, count(distinct paper_id)::bigint as papers,
         row_number() over (order by count(*) desc, term asc)::int as rank
  from abs_terms group by term)
where rank <= 262144""")


def abstract_term_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary bag of words per paper: sorted distinct in-vocabulary abstract terms."""
    cleaned = tables.clean_papers(spark, tables_dir)
    index = pair_features.text_index(cleaned)
    empty = F.array().cast("array<string>")
    return (cleaned.select("paper_id").join(index.term_sets, "paper_id", "left")
            .select("paper_id", F.coalesce("terms", empty).alias("terms"),
                    F.coalesce("term_count", F.lit(0)).cast("int").alias("term_count")))


ABSTRACT_TERM_SETS_SQL = ("with " + sql.NODES + """
select paper_id, abstract_set as terms, set_size::int as term_count from nodes""")


def _pair_feature(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    pairs = tables.candidate_pairs(spark, tables_dir)
    return pair_features.text_features(pairs, tables.text_index(spark, tables_dir), [name])


def _pair_feature_sql(expr: str, name: str) -> str:
    return ("with " + sql.NODES + f"""
select p.source_id, p.target_id, {expr} as {name}
from candidate_pairs p
join nodes t on t.paper_id = p.target_id
join nodes s on s.paper_id = p.source_id""")


def abstract_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary cosine of the two abstracts' in-vocabulary term sets per candidate pair."""
    return _pair_feature(spark, tables_dir, "cosine_similarity")


ABSTRACT_COSINE_SQL = _pair_feature_sql(sql.COSINE_SQL, "cosine_similarity")


def title_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target title tokens (repeats counted) found in the source title, per candidate pair."""
    return _pair_feature(spark, tables_dir, "num_of_same_words_in_title")


TITLE_OVERLAP_SQL = _pair_feature_sql(sql.overlap_sql("t.title_tokens", "s.title_tokens"),
                                      "num_of_same_words_in_title")


def abstract_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target abstract tokens (repeats counted) found in the source abstract, per candidate pair."""
    return _pair_feature(spark, tables_dir, "num_of_same_words_in_abstract")


ABSTRACT_OVERLAP_SQL = _pair_feature_sql(sql.overlap_sql("t.abstract_tokens", "s.abstract_tokens"),
                                         "num_of_same_words_in_abstract")


def _papers_pair_feature(spark: SparkSession, tables_dir: str, expr, name: str) -> DataFrame:
    """A feature that needs only the filled paper rows (no tokens)."""
    pairs = tables.candidate_pairs(spark, tables_dir)
    attached = pair_features.attach_papers(pairs, tables.clean_papers(spark, tables_dir), how="inner")
    return attached.select("source_id", "target_id", expr.alias(name))


def same_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when either author string contains the other, per candidate pair."""
    expr = tx.either_contains(F.col("target_authors"), F.col("source_authors"))
    return _papers_pair_feature(spark, tables_dir, expr, "have_same_authors")


SAME_AUTHORS_SQL = _pair_feature_sql(sql.SAME_AUTHORS_SQL, "have_same_authors")


def year_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target year minus source year (missing year read as 0), per candidate pair."""
    expr = (F.col("target_year") - F.col("source_year")).cast("int")
    return _papers_pair_feature(spark, tables_dir, expr, "year_gap")


YEAR_GAP_SQL = _pair_feature_sql("(t.year - s.year)::int", "year_gap")


def attach_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both papers' filled descriptions on every candidate pair row (nulls for unknown ids)."""
    return pair_features.attach_papers(tables.candidate_pairs(spark, tables_dir),
                                       tables.clean_papers(spark, tables_dir), how="left")


ATTACH_PAPERS_SQL = ("with " + sql.CLEAN_PAPERS + """
select p.source_id, p.target_id,
       s.title as source_title, s.abstract as source_abstract, s.authors as source_authors, s.year as source_year,
       t.title as target_title, t.abstract as target_abstract, t.authors as target_authors, t.year as target_year
from candidate_pairs p
left join clean_papers s on s.paper_id = p.source_id
left join clean_papers t on t.paper_id = p.target_id""")


def edge_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when the target paper cites the source paper, per candidate pair row."""
    return labels.edge_label(tables.candidate_pairs(spark, tables_dir), tables.citations(spark, tables_dir))


EDGE_LABEL_SQL = """
with linked as (select distinct citing_id, cited_id from citations
                where citing_id is not null and cited_id is not null)
select p.source_id, p.target_id,
       (case when l.citing_id is null then 0 else 1 end)::int as label
from candidate_pairs p
left join linked l on l.citing_id = p.target_id and l.cited_id = p.source_id"""


def edge_label_undirected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when either paper of the candidate pair cites the other."""
    return labels.edge_label_undirected(tables.candidate_pairs(spark, tables_dir),
                                        tables.citations(spark, tables_dir))


EDGE_LABEL_UNDIRECTED_SQL = """
with linked as (select distinct citing_id, cited_id from citations
                where citing_id is not null and cited_id is not null)
select p.source_id, p.target_id,
       (case when exists (select 1 from linked l
                          where (l.citing_id = p.target_id and l.cited_id = p.source_id)
                             or (l.citing_id = p.source_id and l.cited_id = p.target_id))
             then 1 else 0 end)::int as label
from candidate_pairs p"""


def positive_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training graph edges: labelled pairs with edge = 1 as src -> dst, repeats kept,
    written as an edge table and read back."""
    path = scratch_path(spark, "positive-edges")
    labels.positive_edges(tables.labelled_pairs(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


POSITIVE_EDGES_SQL = """
select source_id as src, target_id as dst from labelled_pairs
where edge = 1 and source_id is not null and target_id is not null"""


def candidate_text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five text features and the citation label of every candidate pair with known papers."""
    return tables.candidate_text_features(spark, tables_dir)


CANDIDATE_TEXT_FEATURES_SQL = "with " + sql.CANDIDATE_FEATURES + "\nselect * from candidate_features"


def labelled_text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five text features of every labelled pair with known papers and a 0/1 label."""
    return tables.labelled_text_features(spark, tables_dir)


LABELLED_TEXT_FEATURES_SQL = ("with " + sql.NODES + f"""
select p.source_id, p.target_id, p.edge, {sql.TEXT_FEATURE_COLUMNS}
from labelled_pairs p
join nodes t on t.paper_id = p.target_id
join nodes s on s.paper_id = p.source_id
where p.edge in (0, 1)""")


def skip_invalid_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate feature rows without a null or NaN feature (what a model can take)."""
    from citelink.operators import learning
    kept, removed = learning.skip_invalid(stored(tables.candidate_text_features(spark, tables_dir), "candidate-features"))
    log.info("feature rows removed for a null or NaN feature: %d", removed.count())
    return kept


SKIP_INVALID_FEATURES_SQL = ("with " + sql.CANDIDATE_FEATURES + """
select * from candidate_features
where cosine_similarity is not null and not isnan(cosine_similarity)
  and num_of_same_words_in_title is not null and num_of_same_words_in_abstract is not null
  and have_same_authors is not null and year_gap is not null""")


def title_term_frequency_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of the two titles' term-count vectors, per candidate pair."""
    from citelink.functions import vectors
    pairs = tables.candidate_pairs(spark, tables_dir)
    cleaned = tables.clean_papers(spark, tables_dir)
    counts = tokens.term_counts(cleaned, "title")
    known = cleaned.select("paper_id")
    return vectors.term_frequency_cosine(pairs, counts, known)


TITLE_TERM_FREQUENCY_COSINE_SQL = ("with " + sql.CLEAN_PAPERS + f""",
tc as (select paper_id, term, count(*) as n
       from (select paper_id, unnest({sql.terms_sql('title')}) as term from clean_papers) group by all),
norms as (select paper_id, sqrt(sum(n * n)::double) as norm from tc group by paper_id),
dots as (
  select p.source_id, p.target_id, sum(a.n * b.n)::double as dot
  from (select distinct source_id, target_id from candidate_pairs) p
  join tc a on a.paper_id = p.source_id
  join tc b on b.paper_id = p.target_id and b.term = a.term
  group by all
)
select p.source_id, p.target_id,
       case when coalesce(ns.norm, 0) = 0 or coalesce(nt.norm, 0) = 0 then 'NaN'::double
            else coalesce(d.dot, 0) / (ns.norm * nt.norm) end as tf_cosine
from candidate_pairs p
join clean_papers cs on cs.paper_id = p.source_id
join clean_papers ct on ct.paper_id = p.target_id
left join norms ns on ns.paper_id = p.source_id
left join norms nt on nt.paper_id = p.target_id
left join dots d on d.source_id = p.source_id and d.target_id = p.target_id""")


def similar_abstract_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paper pairs with abstract cosine >= 0.8, found by MinHash LSH and verified exactly."""
    from citelink.operators import similarity
    index = tables.text_index(spark, tables_dir)
    return similarity.similar_pairs(index.term_sets.select("paper_id", "terms"))
