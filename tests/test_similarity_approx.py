import itertools
import math

from pyspark.sql import functions as F

from citelink.operators import approx, graph
from citelink.plans import tables


def _brute_force(sets, threshold):
    out = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        if sa and sb:
            c = len(sa & sb) / math.sqrt(len(sa) * len(sb))
            if c >= threshold:
                out[(min(a, b), max(a, b))] = c
    return out


def test_frequent_terms_error_bound(spark, sf001):
    cleaned = tables.clean_papers(spark, sf001)
    from citelink.functions import text as tx
    terms = cleaned.select(F.explode(tx.terms(F.col("abstract"))).alias("term")).repartition(5)
    exact = {r[0]: r[1] for r in terms.groupBy("term").count().collect()}
    total = sum(exact.values())
    got = {r[0]: r[1] for r in approx.frequent_terms(terms, top=50).collect()}
    bound = total / 1000
    assert all(abs(exact[t] - c) <= bound for t, c in got.items())
    top = sorted(exact.values(), reverse=True)[49]
    for t, c in exact.items():
        if c > top + 2 * bound:
            assert t in got


def test_degree_quantiles(spark, sf001):
    deg = graph.in_degrees(tables.citation_edges(spark, sf001))
    values = sorted(r[0] for r in deg.select("in_degree").collect())
    got = {r["q"]: r["value"] for r in approx.degree_quantiles(deg).collect()}
    assert got[1.0] == values[-1]
    n = len(values)
    for q in (0.5, 0.9, 0.99):
        lo = values[max(0, int(q * n - 0.001 * n) - 1)]
        hi = values[min(n - 1, int(q * n + 0.001 * n))]
        assert lo <= got[q] <= hi


def test_frequent_terms_stay_in_the_engine(spark, sf001):
    from citelink.plans import reports
    assert "Python" not in reports.approx_vocabulary_top(spark, sf001)._jdf.queryExecution().toString()
