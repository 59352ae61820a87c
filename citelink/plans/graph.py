"""Named queries on the citation graph: degrees, PageRank, pair graph features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelink.operators import graph, labels, pagerank_store
from citelink.plans import tables
from citelink.session import scratch_path

_EDGES_SQL = """e as (select citing_id as src, cited_id as dst from citations
       where citing_id is not null and cited_id is not null)"""


def degree_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations received per cited paper."""
    return graph.in_degrees(tables.citation_edges(spark, tables_dir))


DEGREE_IN_SQL = f"with {_EDGES_SQL} select dst as paper_id, count(*)::bigint as in_degree from e group by dst"


def degree_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations made per citing paper."""
    return graph.out_degrees(tables.citation_edges(spark, tables_dir))


DEGREE_OUT_SQL = f"with {_EDGES_SQL} select src as paper_id, count(*)::bigint as out_degree from e group by src"


def degree_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In, out and total degree of every endpoint."""
    return graph.degrees(tables.citation_edges(spark, tables_dir))


DEGREE_TOTAL_SQL = f"""with {_EDGES_SQL},
ends as (select dst as paper_id, 1 as i, 0 as o from e union all select src, 0, 1 from e)
select paper_id, sum(i)::bigint as in_degree, sum(o)::bigint as out_degree, (sum(i) + sum(o))::bigint as degree
from ends group by paper_id"""


def _pagerank_sql(edges_cte: str) -> str:
    return f"""with recursive {edges_cte},
od as (select src, count(*) as od from e group by src),
w as (select e.src, e.dst, count(*)::double / any_value(od.od) as w from e join od using (src) group by e.src, e.dst),
v as (select src as id from e union select dst from e),
r(round, id, delta) as (
  select 0, id, 0.15::double from v
  union all
  select r.round + 1, w.dst, 0.85 * sum(r.delta * w.w)
  from r join w on w.src = r.id
  where r.delta > 0.0001
  group by r.round, w.dst
),
ranks as (select id, sum(delta) as rank from r group by id)
select id as paper_id, rank * (select count(*) from ranks) / (select sum(rank) from ranks) as pagerank
from ranks"""


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convergent PageRank of every citation endpoint (tolerance 1e-4, reset 0.15)."""
    return graph.pagerank(tables.citation_edges(spark, tables_dir))


PAGERANK_SQL = _pagerank_sql(_EDGES_SQL)


def pagerank_restartable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same PageRank run as a resumable job whose state is saved after every round.

    A new state folder under the checkpoint folder is used; rerunning
    ``pagerank_store.run`` with the same folder resumes from the last round.
    """
    edges = tables.citation_edges(spark, tables_dir)
    state_dir = scratch_path(spark, "pagerank-state")
    ranks, _ = pagerank_store.run(edges, state_dir)
    ranks.write.mode("overwrite").parquet(f"{state_dir}/ranks")
    return spark.read.parquet(f"{state_dir}/ranks")


PAGERANK_RESTARTABLE_SQL = PAGERANK_SQL


def _positive_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.positive_edges(tables.labelled_pairs(spark, tables_dir))


def training_graph_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven graph features of every candidate pair on the positive-training-pair graph."""
    vertex = graph.vertex_features(_positive_graph(spark, tables_dir))
    return graph.graph_features(tables.candidate_pairs(spark, tables_dir), vertex)


_POSITIVE_EDGES_SQL = """e as (select source_id as src, target_id as dst from labelled_pairs
       where edge = 1 and source_id is not null and target_id is not null)"""

TRAINING_GRAPH_FEATURES_SQL = _pagerank_sql(_POSITIVE_EDGES_SQL).replace(
    "select id as paper_id, rank * (select count(*) from ranks) / (select sum(rank) from ranks) as pagerank\nfrom ranks",
    """, pr as (select id as paper_id, rank * (select count(*) from ranks) / (select sum(rank) from ranks) as pagerank
       from ranks),
ends as (select dst as paper_id, 1 as i, 0 as o from e union all select src, 0, 1 from e),
deg as (select paper_id, sum(i) as ind, sum(o) as outd, sum(i) + sum(o) as d from ends group by paper_id)
select p.source_id, p.target_id,
       coalesce(ps.pagerank, 0.0) as source_pagerank, coalesce(pt.pagerank, 0.0) as target_pagerank,
       coalesce(ds.ind, 0)::int as source_indegree, coalesce(dt.ind, 0)::int as target_indegree,
       coalesce(ds.outd, 0)::int as source_outdegree, coalesce(dt.outd, 0)::int as target_outdegree,
       coalesce(dt.d * ds.d, 0)::bigint as neighbour_similarity
from candidate_pairs p
left join pr ps on ps.paper_id = p.source_id
left join pr pt on pt.paper_id = p.target_id
left join deg ds on ds.paper_id = p.source_id
left join deg dt on dt.paper_id = p.target_id""")


def preferential_attachment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product of the two papers' total citation degrees, per candidate pair row."""
    return graph.preferential_attachment(tables.candidate_pairs(spark, tables_dir),
                                         tables.citation_edges(spark, tables_dir))


PREFERENTIAL_ATTACHMENT_SQL = f"""with {_EDGES_SQL},
ends as (select dst as paper_id from e union all select src from e),
deg as (select paper_id, count(*) as d from ends group by paper_id)
select p.source_id, p.target_id, coalesce(dt.d * ds.d, 0)::bigint as score
from candidate_pairs p
left join deg ds on ds.paper_id = p.source_id
left join deg dt on dt.paper_id = p.target_id"""


def edge_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct id that occurs on either side of a citation."""
    from citelink.operators import sampling
    return sampling.edge_nodes(tables.citations(spark, tables_dir))


EDGE_NODES_SQL = """select citing_id as paper_id from citations where citing_id is not null
union select cited_id from citations where cited_id is not null"""


def most_cited_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most cited papers with title, year and share of all citations."""
    from citelink.operators import profiles
    return profiles.most_cited(tables.citation_edges(spark, tables_dir), tables.papers_raw(spark, tables_dir))


MOST_CITED_PAPERS_SQL = f"""with {_EDGES_SQL},
first_papers as (
  select paper_id, title, year from papers where paper_id is not null
  qualify row_number() over (partition by paper_id order by title asc nulls first,
      abstract asc nulls first, authors asc nulls first, year asc nulls first) = 1
),
deg as (select dst as paper_id, count(*) as in_degree from e group by dst),
top as (select paper_id, in_degree, row_number() over (order by in_degree desc, paper_id asc) as rank from deg)
select top.rank::int as rank, top.paper_id, top.in_degree::bigint as in_degree, f.title, f.year,
       top.in_degree::double / (select count(*) from e) as share
from top left join first_papers f using (paper_id)
where top.rank <= 100"""


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of citations received (0.5 ... 0.999) and the exact maximum."""
    from citelink.operators import approx
    return approx.degree_quantiles(graph.in_degrees(tables.citation_edges(spark, tables_dir)))
