"""Declared schemas of the four input tables and of the feature tables.

Reading with these schemas (never type inference) keeps column types stable
across files and avoids an extra inference pass over large inputs.
"""

from pyspark.sql import types as T

PAPERS = T.StructType([
    T.StructField("paper_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

CITATIONS = T.StructType([
    T.StructField("citing_id", T.LongType()),
    T.StructField("cited_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
])

LABELLED_PAIRS = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("target_id", T.LongType()),
    T.StructField("edge", T.IntegerType()),
])

CANDIDATE_PAIRS = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("target_id", T.LongType()),
])

EDGES = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
])

IDS = T.StructType([T.StructField("paper_id", T.LongType())])

TABLES = {
    "papers": PAPERS,
    "citations": CITATIONS,
    "labelled_pairs": LABELLED_PAIRS,
    "candidate_pairs": CANDIDATE_PAIRS,
}

# The five text features in the order the outlier and clustering jobs use.
TEXT_FEATURES = [
    "cosine_similarity",
    "num_of_same_words_in_title",
    "num_of_same_words_in_abstract",
    "have_same_authors",
    "year_gap",
]

# The candidate feature table: pair, five text features, citation label.
CANDIDATE_FEATURES = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("target_id", T.LongType()),
    T.StructField("cosine_similarity", T.DoubleType()),
    T.StructField("num_of_same_words_in_title", T.IntegerType()),
    T.StructField("num_of_same_words_in_abstract", T.IntegerType()),
    T.StructField("have_same_authors", T.IntegerType()),
    T.StructField("year_gap", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
])

# The seven graph features of a pair.
GRAPH_FEATURES = [
    "source_pagerank",
    "target_pagerank",
    "source_indegree",
    "target_indegree",
    "source_outdegree",
    "target_outdegree",
    "neighbour_similarity",
]

# Slot order of the 14-slot supervised feature vector (pair ids included).
SUPERVISED_SLOTS = [
    "source_id",
    "target_id",
    "num_of_same_words_in_title",
    "num_of_same_words_in_abstract",
    "source_indegree",
    "target_indegree",
    "source_outdegree",
    "target_outdegree",
    "cosine_similarity",
    "neighbour_similarity",
    "have_same_authors",
    "year_gap",
    "source_pagerank",
    "target_pagerank",
]

# Slot order of the 5-slot text vector used by the clustering jobs.
TEXT_SLOTS = [
    "num_of_same_words_in_title",
    "num_of_same_words_in_abstract",
    "cosine_similarity",
    "have_same_authors",
    "year_gap",
]
