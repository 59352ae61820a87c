"""Shared SQL fragments for the reference SQL of the queries.

The reference SQL states in plain SQL what a query returns, over views named
after the input tables (papers, citations, labelled_pairs, candidate_pairs);
tests run it in DuckDB and compare it with the Spark result. The fragments
below are the pieces many of those statements share.
"""

from citelink.functions.text import STOP_WORDS, UNKNOWN_ABSTRACT, UNKNOWN_AUTHORS, UNKNOWN_TITLE


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


STOP_LIST = "[" + ", ".join(_quote(w) for w in STOP_WORDS) + "]"

WS_CLASS = r"[ \t\n\v\f\r]"


def terms_sql(expr: str) -> str:
    """SQL for the stop-word-filtered token list of a text expression."""
    low = f"lower({expr})"
    stripped = f"regexp_replace({low}, '{WS_CLASS}+$', '')"
    toks = (f"(case when {low} = '' then [''] when {stripped} = '' then []::varchar[] "
            f"else regexp_split_to_array({stripped}, '{WS_CLASS}') end)")
    return f"list_filter({toks}, lambda t: not list_contains({STOP_LIST}, lower(t)))"


def raw_tokens_sql(expr: str) -> str:
    low = f"lower({expr})"
    stripped = f"regexp_replace({low}, '{WS_CLASS}+$', '')"
    return (f"(case when {low} = '' then [''] when {stripped} = '' then []::varchar[] "
            f"else regexp_split_to_array({stripped}, '{WS_CLASS}') end)")


# One row per paper_id: its first row by title, abstract, authors, year
# (ascending, nulls first), texts filled, year kept as is.
FIRST_PAPERS = """
first_papers as (
  select paper_id, title, abstract, authors, year from papers
  where paper_id is not null
  qualify row_number() over (partition by paper_id order by title asc nulls first,
      abstract asc nulls first, authors asc nulls first, year asc nulls first) = 1
)"""

CLEAN_PAPERS = FIRST_PAPERS + f""",
clean_papers as (
  select paper_id,
         coalesce(title, {_quote(UNKNOWN_TITLE)}) as title,
         coalesce(abstract, {_quote(UNKNOWN_ABSTRACT)}) as abstract,
         coalesce(authors, {_quote(UNKNOWN_AUTHORS)}) as authors,
         coalesce(year, 0)::int as year
  from first_papers
)"""

# Token lists, vocabulary (capped, ties by term) and in-vocabulary term sets.
NODES = CLEAN_PAPERS + f""",
tok as (
  select paper_id, {terms_sql('title')} as title_tokens, {terms_sql('abstract')} as abstract_tokens,
         authors, year
  from clean_papers
),
abs_terms as (
  select paper_id, unnest(abstract_tokens) as term from tok
),
vocab as (
  select term from (
    select term, count(*) as occurrences from abs_terms group by term
    order by occurrences desc, term asc limit 262144)
),
sets as (
  select paper_id, list_sort(list(distinct term)) as terms
  from abs_terms where term in (select term from vocab) group by paper_id
),
nodes as (
  select t.paper_id, t.title_tokens, t.abstract_tokens,
         coalesce(s.terms, []::varchar[]) as abstract_set, len(coalesce(s.terms, [])) as set_size,
         t.authors, t.year
  from tok t left join sets s using (paper_id)
)"""


def overlap_sql(target: str, source: str) -> str:
    """Target tokens (with repeats) that occur in the source list."""
    return f"len(list_filter({target}, lambda x: list_contains({source}, x)))::int"


COSINE_SQL = """case when t.set_size = 0 or s.set_size = 0 then 'NaN'::double
       else len(list_intersect(t.abstract_set, s.abstract_set)) / sqrt(t.set_size::double * s.set_size) end"""

SAME_AUTHORS_SQL = "(case when contains(t.authors, s.authors) or contains(s.authors, t.authors) then 1 else 0 end)::int"

# Five text features of the rows of a pair table aliased p, joined with the
# node rows t (target) and s (source).
TEXT_FEATURE_COLUMNS = f"""{COSINE_SQL} as cosine_similarity,
       {overlap_sql('t.title_tokens', 's.title_tokens')} as num_of_same_words_in_title,
       {overlap_sql('t.abstract_tokens', 's.abstract_tokens')} as num_of_same_words_in_abstract,
       {SAME_AUTHORS_SQL} as have_same_authors,
       (t.year - s.year)::int as year_gap"""

# Candidate pairs with the five text features and the citation label.
CANDIDATE_FEATURES = NODES + f""",
linked as (
  select distinct citing_id, cited_id from citations
  where citing_id is not null and cited_id is not null
),
candidate_features as (
  select p.source_id, p.target_id,
       {TEXT_FEATURE_COLUMNS},
       (case when exists (select 1 from linked l where l.citing_id = p.target_id and l.cited_id = p.source_id)
             then 1 else 0 end)::int as label
  from candidate_pairs p
  join nodes t on t.paper_id = p.target_id
  join nodes s on s.paper_id = p.source_id
)"""
