"""Named queries: data profiles, quality reports, sampling and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.functions import text as tx
from citelink.operators import approx, papers, profiles, sampling
from citelink.plans import sql, tables
from citelink.session import scratch_path
from citelink.sources import readers, schemas, writers


def citation_graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge, vertex, repeat, self-loop, source/sink and undescribed-endpoint counts."""
    return profiles.citation_graph_profile(tables.citations(spark, tables_dir), tables.papers_raw(spark, tables_dir))


CITATION_GRAPH_PROFILE_SQL = """
with e as (select citing_id as src, cited_id as dst from citations where citing_id is not null and cited_id is not null),
ends as (select dst as id, 1 as i, 0 as o from e union all select src, 0, 1 from e),
deg as (select id, sum(i) as ind, sum(o) as outd from ends group by id),
known as (select distinct paper_id from papers where paper_id is not null)
select (select count(*) from e)::bigint as edges,
       (select count(*) from (select distinct src, dst from e))::bigint as distinct_edges,
       (select count(*) from e where src = dst)::bigint as self_loops,
       count(*)::bigint as vertices,
       count(*) filter (where ind = 0)::bigint as only_citing,
       count(*) filter (where outd = 0)::bigint as only_cited,
       count(*) filter (where id not in (select paper_id from known))::bigint as undescribed,
       max(ind)::bigint as max_in_degree,
       max(outd)::bigint as max_out_degree
from deg"""


def pair_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes, repeats, unknown ids, self pairs, label balance and conflicts of both pair tables."""
    return profiles.pair_table_profile(tables.labelled_pairs(spark, tables_dir),
                                       tables.candidate_pairs(spark, tables_dir),
                                       tables.papers_raw(spark, tables_dir))


PAIR_TABLE_PROFILE_SQL = """
with known as (select distinct paper_id from papers where paper_id is not null)
select 'labelled_pairs' as table_name, count(*)::bigint as rows,
       (select count(*) from (select distinct source_id, target_id from labelled_pairs))::bigint as distinct_pairs,
       (count(*) - (select count(*) from (select distinct * from labelled_pairs)))::bigint as repeated_rows,
       count(*) filter (where source_id is null or target_id is null
                        or source_id not in (select paper_id from known)
                        or target_id not in (select paper_id from known))::bigint as unknown_id_rows,
       count(*) filter (where source_id = target_id)::bigint as self_pairs,
       count(*) filter (where edge = 1)::bigint as positive_rows,
       (select count(*) from (select source_id, target_id from labelled_pairs where edge in (0, 1)
                              group by all having count(distinct edge) = 2))::bigint as conflicting_pairs
from labelled_pairs
union all
select 'candidate_pairs', count(*)::bigint,
       (select count(*) from (select distinct source_id, target_id from candidate_pairs))::bigint,
       (count(*) - (select count(*) from (select distinct * from candidate_pairs)))::bigint,
       count(*) filter (where source_id is null or target_id is null
                        or source_id not in (select paper_id from known)
                        or target_id not in (select paper_id from known))::bigint,
       count(*) filter (where source_id = target_id)::bigint,
       null::bigint, null::bigint
from candidate_pairs"""


def dangling_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citation rows naming a paper without a description, with the missing side(s)."""
    return profiles.dangling_citations(tables.citations(spark, tables_dir), tables.papers_raw(spark, tables_dir))


DANGLING_CITATIONS_SQL = """
with known as (select distinct paper_id from papers where paper_id is not null),
f as (select c.*, citing_id in (select paper_id from known) as kc,
             cited_id in (select paper_id from known) as kd
      from citations c)
select citing_id, cited_id, logged_at,
       case when not coalesce(kc, false) and not coalesce(kd, false) then 'both'
            when not coalesce(kc, false) then 'citing' else 'cited' end as missing
from f
where (citing_id is not null and not kc) or (cited_id is not null and not kd)"""


def papers_repeated_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paper ids on more than one row, with row and distinct-version counts."""
    return papers.repeated_ids(tables.papers_raw(spark, tables_dir))


PAPERS_REPEATED_IDS_SQL = """
select paper_id, count(*)::bigint as rows,
       count(distinct (title, abstract, authors, year))::bigint as versions
from papers where paper_id is not null
group by paper_id having count(*) >= 2"""


def feature_summary_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature means per citation label, to check the features separate linked pairs."""
    return profiles.feature_summary_by_label(tables.candidate_text_features(spark, tables_dir))


FEATURE_SUMMARY_BY_LABEL_SQL = "with " + sql.CANDIDATE_FEATURES + """
select label, count(*)::bigint as rows,
       count(*) filter (where isnan(cosine_similarity))::bigint as nan_cosine,
       avg(cosine_similarity) filter (where not isnan(cosine_similarity)) as mean_cosine,
       avg(num_of_same_words_in_title::double) as mean_title_overlap,
       avg(num_of_same_words_in_abstract::double) as mean_abstract_overlap,
       avg(have_same_authors::double) as same_authors_share,
       avg(year_gap::double) as mean_year_gap
from candidate_features group by label"""


def approx_vocabulary_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 1,000 most frequent abstract terms from bounded-memory summaries."""
    cleaned = tables.clean_papers(spark, tables_dir)
    terms = cleaned.select(F.explode(tx.terms(F.col("abstract"))).alias("term"))
    return approx.frequent_terms(terms, top=1000)


def node_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """500 citation endpoints drawn uniformly without replacement (seeded),
    written one id per line and read back."""
    nodes = sampling.edge_nodes(tables.citations(spark, tables_dir))
    path = scratch_path(spark, "node-sample")
    writers.write_ids(sampling.sample_nodes(nodes, sampling.DEFAULT_SAMPLE), path)
    return readers.read_ids(spark, path)


def all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unordered pair of the 500 sampled citation endpoints, written
    space separated with a header and read back."""
    nodes = sampling.edge_nodes(tables.citations(spark, tables_dir))
    path = scratch_path(spark, "all-pairs")
    writers.write_pairs(sampling.all_pairs(sampling.sample_nodes(nodes, sampling.DEFAULT_SAMPLE)), path)
    return readers.read_pairs(spark, path, sep=" ", schema=schemas.CANDIDATE_PAIRS)
