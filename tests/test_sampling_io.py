import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from citelink.operators import sampling
from citelink.sources import readers, schemas, writers


@pytest.fixture()
def nodes(spark):
    return spark.range(1, 1201).select(F.col("id").alias("paper_id"))


def test_sample_size_uniqueness_determinism(nodes):
    a = [r[0] for r in sampling.sample_nodes(nodes, 500, seed=7).collect()]
    b = [r[0] for r in sampling.sample_nodes(nodes, 500, seed=7).collect()]
    c = [r[0] for r in sampling.sample_nodes(nodes, 500, seed=8).collect()]
    assert len(a) == 500 and len(set(a)) == 500 and set(a) <= set(range(1, 1201))
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)


def test_sample_larger_than_population(nodes):
    got = sampling.sample_nodes(nodes.limit(30), 500).count()
    assert got == 30


def test_sample_is_roughly_uniform(nodes):
    # every id's inclusion rate over many seeds should be near 500/1200
    hits = {}
    for seed in range(40):
        for r in sampling.sample_nodes(nodes, 500, seed=seed).collect():
            hits[r[0]] = hits.get(r[0], 0) + 1
    low = sum(v for k, v in hits.items() if k <= 600)
    high = sum(v for k, v in hits.items() if k > 600)
    assert abs(low - high) / (low + high) < 0.05


def test_all_pairs_against_combinations(spark, nodes):
    sample = sampling.sample_nodes(nodes, 40, seed=3)
    order = [r["paper_id"] for r in sample.orderBy("pos").collect()]
    got = sorted((r[0], r[1]) for r in sampling.all_pairs(sample).collect())
    assert got == sorted(itertools.combinations(order, 2))
    assert len(got) == 40 * 39 // 2


def test_feature_csv_round_trip(spark, scratch):
    rows = [(1, 2, float("nan"), 0, 3, 1, -4, 0), (1, 2, 0.1 + 0.2, 5, 0, 0, 0, 1), (3, 4, 1e-300, 1, 1, 1, 2003, 1)]
    df = spark.createDataFrame(rows, schemas.CANDIDATE_FEATURES)
    path = os.path.join(scratch, "features")
    writers.write_features(df, path)
    writers.write_features(df, path)
    assert any(f.endswith(".csv.gz") for f in os.listdir(path))
    back = readers.read_features(spark, path, schemas.CANDIDATE_FEATURES).collect()

    def key(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, back), key=repr) == sorted(map(key, rows), key=repr)


def test_pair_and_id_lists_round_trip(spark, scratch):
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "source_id bigint, target_id bigint")
    writers.write_pairs(pairs, os.path.join(scratch, "pairs"))
    text = "".join(open(os.path.join(scratch, "pairs", f)).read()
                   for f in os.listdir(os.path.join(scratch, "pairs")) if f.endswith(".csv"))
    assert text.splitlines()[0] == "Source Target"
    back = readers.read_pairs(spark, os.path.join(scratch, "pairs"))
    assert sorted(map(tuple, back.collect())) == [(1, 2), (1, 3), (2, 3)]
    ids = spark.createDataFrame([(5,), (7,)], "paper_id bigint")
    writers.write_ids(ids, os.path.join(scratch, "ids"))
    assert sorted(r[0] for r in readers.read_ids(spark, os.path.join(scratch, "ids")).collect()) == [5, 7]


def test_edge_list_reader(spark, scratch):
    path = os.path.join(scratch, "edges.txt")
    with open(path, "w") as f:
        f.write("# FromNodeId ToNodeId\n1 2\n1\t3\n2   3\n\n6 6 extra\n1 2\n")
    got = sorted(map(tuple, readers.read_edge_list(spark, path).collect()))
    assert got == [(1, 2), (1, 2), (1, 3), (2, 3), (6, 6)]


def test_points_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 0.5, 1.0, 2.0, 0.0, -3.0), (0, float("nan"), 0.0, 0.0, 1.0, 4.0)],
                               "label int, x1 double, x2 double, x3 double, x4 double, x5 double")
    cols = ["x1", "x2", "x3", "x4", "x5"]
    writers.write_points(df, os.path.join(scratch, "p"), cols)
    writers.write_labelled_points(df, os.path.join(scratch, "lp"), "label", cols)
    assert readers.read_points(spark, os.path.join(scratch, "p")).count() == 2
    back = sorted(readers.read_labelled_points(spark, os.path.join(scratch, "lp")).collect(), key=lambda r: r[0])
    assert back[1]["x1"] == 0.5 and back[0]["label"] == 0 and math.isnan(back[0]["x1"])


def test_pairs_as_text(spark, scratch):
    path = os.path.join(scratch, "train.txt")
    with open(path, "w") as f:
        f.write("Source Target Edge\n1 2 1\n3 4 0\n")
    df = readers.read_pairs(spark, path, labelled=True, as_text=True)
    assert dict(df.dtypes) == {"source_id": "string", "target_id": "string", "edge": "string"}
    assert sorted(map(tuple, df.collect())) == [("1", "2", "1"), ("3", "4", "0")]
