"""Vocabulary cuts, the plan of the text index, and what follows from repeated paper ids."""

from citelink.operators import graph as graph_features
from citelink.operators import labels, learning, pair_features, sampling, tokens
from citelink.plans import ingest, models, tables, text

from .conftest import spark_rows


def test_vocabulary_keeps_the_first_terms_of_a_tie(spark):
    rows = [(1, "b", 3), (1, "a", 1), (2, "c", 1), (2, "d", 1), (3, "e", 1), (3, "b", 2)]
    counts = spark.createDataFrame(rows, "paper_id long, term string, n long")
    got = {cap: [(r.term, r.occurrences, r["rank"]) for r in tokens.vocabulary(counts, cap).orderBy("rank").collect()] for cap in (1, 3, 9)}
    assert got == {1: [("b", 5, 1)], 3: [("b", 5, 1), ("a", 1, 2), ("c", 1, 3)],
                   9: [("b", 5, 1), ("a", 1, 2), ("c", 1, 3), ("d", 1, 4), ("e", 1, 5)]}


def test_index_marks_terms_without_moving_them(spark, sf001):
    index = pair_features.text_index(tables.clean_papers(spark, sf001))
    plan = index.terms._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(term" not in plan
    assert "split(" not in plan  # the abstracts were tokenized before


def test_year_gap_reads_abstracts_of_repeated_ids_only(spark, sf001):
    plan = text.year_gap(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<paper_id:bigint,year:int>" in plan


def test_exported_pairs_equal_all_pairs(spark, sf001):
    sample = sampling.sample_nodes(sampling.edge_nodes(tables.citations(spark, sf001)))
    assert spark_rows(ingest.pair_list_export(spark, sf001)) == spark_rows(sampling.all_pairs(sample))


def jobs_schema(spark, folder):
    return spark.read.csv(f"{folder}/testing_set_with_features_labeled", header=True, inferSchema=True).schema


def test_terms_are_counted_where_the_paper_lies(spark):
    texts = ["b a b  B the c a b", "", None, "x", "the of", "é É è"]
    papers = spark.createDataFrame(list(enumerate(texts)), "paper_id long, abstract string").repartition(8)
    counts = tokens.term_counts(papers)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "hashpartitioning" not in plan  # that of the rows made here; "a" and "the" are stop words
    assert sorted(map(tuple, counts.collect())) == [(0, "", 1), (0, "b", 4), (0, "c", 1), (1, "", 1), (3, "x", 1), (5, "è", 1), (5, "é", 2)]


def test_abstracts_are_compared_in_the_row_of_the_pair(spark):
    papers = spark.createDataFrame([(1, "t", "b b c c c zz", "x", 2000), (2, "t", "b c q", "x", 2001)],
                                   "paper_id long, title string, abstract string, authors string, year int")
    pairs = spark.createDataFrame([(2, 1)], "source_id long, target_id long")
    for cap, cosine in ((1, 1.0), (100, 2 / 3)):  # terms outside the vocabulary count for the overlap only
        found = pair_features.text_features(pairs, pair_features.text_index(papers, cap))
        assert "term#" not in "".join(x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "source_id" in x)
        row = found.first()
        assert row.num_of_same_words_in_abstract == 5 and abs(row.cosine_similarity - cosine) < 1e-12


def test_common_terms_take_two_bytes_and_all_others_still_count(spark, monkeypatch):
    papers = spark.createDataFrame([(1, "t", "b b c c c d zz", "x", 2000), (2, "t", "b c d q", "x", 2001)],
                                   "paper_id long, title string, abstract string, authors string, year int")
    pairs = spark.createDataFrame([(2, 1)], "source_id long, target_id long")
    for last in (1, 2, 100):
        monkeypatch.setattr(pair_features, "_LAST_COMMON", last)
        index = pair_features.text_index(papers, 4)
        assert "common:array<smallint>" in index.nodes.schema["abstract_terms"].dataType.simpleString()
        row = pair_features.text_features(pairs, index).first()
        assert row.num_of_same_words_in_abstract == 6 and abs(row.cosine_similarity - 3 / 12 ** 0.5) < 1e-12


def test_texts_are_split_once_to_count_their_terms(spark):
    papers = spark.createDataFrame([(1, "b a b")], "paper_id long, abstract string")
    assert tokens.term_counts(papers)._jdf.queryExecution().executedPlan().toString().count("split(") == 1


def test_a_filter_on_features_does_not_compare_the_texts_again(spark):
    papers = spark.createDataFrame([(1, "t", "b b c", "x", 2000), (2, "t", "b q", "x", 2001)],
                                   "paper_id long, title string, abstract string, authors string, year int")
    pairs = spark.createDataFrame([(2, 1)], "source_id long, target_id long")
    found = pair_features.text_features(pairs, pair_features.text_index(papers).checkpointed())
    kept, _ = learning.skip_invalid(found)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "Filter" in x and "array_intersect" in x]
    assert kept.first().num_of_same_words_in_abstract == 2


def test_pairs_meet_each_paper_once_for_all_features(spark):
    papers = spark.createDataFrame([(1, "t", "b", "x", 2000), (2, "t", "b", "x", 2001)],
                                   "paper_id long, title string, abstract string, authors string, year int")
    vertices = graph_features.vertex_features(spark.createDataFrame([(2, 9)], "src long, dst long"))
    pairs = spark.createDataFrame([(2, 1), (2, 9)], "source_id long, target_id long")
    found = models.FeatureSources.of(pair_features.text_index(papers), vertices).features(pairs)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
    row, = found.collect()  # 9 is not described
    assert (row.target_id, row.source_outdegree, row.target_pagerank, row.neighbour_similarity, row.year_gap) == (1, 1, 0.0, 0, -1)
