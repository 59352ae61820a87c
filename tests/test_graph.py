import pytest

from citelink.operators import graph, pagerank_store

# Hand-made graph: a double edge 5->4, a self loop 6->6, a sink 4, a source 5.
EDGES = [(1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 4), (5, 4), (6, 6)]
RANKS = {1: 0.805583, 2: 0.642709, 3: 1.188758, 4: 1.060933, 5: 0.300411, 6: 2.001607}


@pytest.fixture()
def edges(spark):
    return spark.createDataFrame(EDGES, "src bigint, dst bigint")


def test_pagerank_matches_hand_computed_values(edges):
    got = {r["paper_id"]: r["pagerank"] for r in graph.pagerank(edges).collect()}
    assert set(got) == set(RANKS)
    for k, v in RANKS.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    assert sum(got.values()) == pytest.approx(len(RANKS))


def test_degrees(edges):
    got = {r["paper_id"]: (r["in_degree"], r["out_degree"], r["degree"]) for r in graph.degrees(edges).collect()}
    assert got == {1: (1, 2, 3), 2: (1, 1, 2), 3: (2, 2, 4), 4: (3, 0, 3), 5: (0, 2, 2), 6: (1, 1, 2)}
    ins = {r["paper_id"]: r["in_degree"] for r in graph.in_degrees(edges).collect()}
    assert 5 not in ins and sum(ins.values()) == len(EDGES)


def test_pagerank_resumes_after_a_stop(edges, scratch):
    state_dir = f"{scratch}/state"
    _, full_rounds = graph.pagerank_state(edges)
    _, first = pagerank_store.run(edges, state_dir, stop_after=3)
    assert first == 3
    ranks, total = pagerank_store.run(edges, state_dir)
    assert total == full_rounds
    got = {r["paper_id"]: r["pagerank"] for r in ranks.collect()}
    for k, v in RANKS.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    _, again = pagerank_store.run(edges, state_dir)
    assert again == full_rounds


def test_graph_features_defaults_and_product(spark, edges):
    vertex = graph.vertex_features(edges)
    pairs = spark.createDataFrame([(1, 3), (3, 1), (1, 99), (None, 1), (1, 3)], "source_id bigint, target_id bigint")
    rows = graph.graph_features(pairs, vertex).orderBy("source_id", "target_id").collect()
    assert len(rows) == 5
    by = {(r["source_id"], r["target_id"]): r for r in rows}
    r = by[(1, 3)]
    assert (r["source_indegree"], r["target_indegree"], r["source_outdegree"], r["target_outdegree"]) == (1, 2, 2, 2)
    assert r["neighbour_similarity"] == 12
    unknown = by[(1, 99)]
    assert unknown["target_pagerank"] == 0.0 and unknown["neighbour_similarity"] == 0


def test_preferential_attachment_is_symmetric(spark, edges):
    pairs = spark.createDataFrame([(1, 3), (3, 1), (4, 7)], "source_id bigint, target_id bigint")
    got = {(r[0], r[1]): r[2] for r in graph.preferential_attachment(pairs, edges).collect()}
    assert got[(1, 3)] == got[(3, 1)] == 12
    assert got[(4, 7)] == 0


def test_pagerank_round_reads_edges_bucketed(spark, edges, capsys):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    state = graph._initial_state(edges, 0.15, parts).checkpoint(eager=True)
    with graph.bucketed_edges(edges, parts) as weighted:
        plan = graph._round(state, weighted, 1e-4, 0.15)
        capsys.readouterr()
        plan.explain()
        text = capsys.readouterr().out
    # the edges come from a bucketed scan (no exchange on the edge list);
    # the messages are shuffled once, by receiver
    assert "Bucketed: true" in text
    assert text.count("Exchange hashpartitioning(dst") == 1


def test_a_round_has_rows_only_for_vertices_that_gain(edges):
    with graph.bucketed_edges(edges, 2) as weighted:
        gains = graph._round(graph._initial_state(edges, 0.15, 2), weighted, 1e-4, 0.15)
        assert {r["id"] for r in gains.collect()} == {1, 2, 3, 4, 6}  # nothing points to 5


def test_rounds_on_few_edges_take_few_tasks(spark, monkeypatch):
    edges = spark.range(10).selectExpr("id as src", "id + 1 as dst")
    assert graph.round_partitions(edges) == 2
    monkeypatch.setattr(graph, "EDGES_PER_PARTITION", 1)
    assert graph.round_partitions(edges) == min(12, int(spark.conf.get("spark.sql.shuffle.partitions")))
