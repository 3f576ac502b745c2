"""Closeness to a member equals the exact solution of the walk's equations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recprep.operators import closeness
from recprep.operators.closeness import walk_shares


def exact(links, start, back=0.15):
    """Shares by solving the equations of all members and items at once."""
    links = {(m, i) for m, i in links if m is not None and i is not None}
    places = sorted({("m", m) for m, _ in links}) + sorted({("i", i) for _, i in links})
    number = {p: n for n, p in enumerate(places)}
    along = np.zeros((len(places), len(places)))
    for m, i in links:
        along[number["m", m], number["i", i]] = along[number["i", i], number["m", m]] = 1
    along /= along.sum(axis=1, keepdims=True)
    origin = np.zeros(len(places))
    origin[number["m", start]] = back
    shares = np.linalg.solve(np.eye(len(places)) - (1 - back) * along.T, origin)
    return {p[1]: shares[n] for p, n in number.items() if p[0] == "i" and shares[n] > 1e-14}


def random_links():
    rng = random.Random(3)
    near = [(f"u{rng.randrange(40)}", int(rng.paretovariate(0.7)) % 30) for _ in range(150)]
    # A part that no link joins to the rest, NULLs and repeats.
    return near + near[:20] + [("far", 100), ("far", 101), (None, 1), ("u1", None)], near[0][0]


def chain():
    return [(f"u{n}", item) for n in range(9) for item in (n, n + 1)], "u0"


@pytest.mark.parametrize("make", [random_links, chain])
def test_shares_equal_the_exact_solution(spark, make):
    links, start = make()
    found = {r["item"]: r["share"] for r in walk_shares(
        spark.createDataFrame(links, "member string, item bigint"), start).collect()}
    want = exact(links, start)
    assert found.keys() == want.keys()
    assert all(abs(found[i] / want[i] - 1) < 1e-3 for i in want)
    assert abs(sum(found.values()) - 17 / 37) < 1e-3


def test_shares_are_the_same_when_items_are_too_many_to_copy(spark, monkeypatch):
    links, start = chain()
    monkeypatch.setattr(closeness, "MOST_COPIED", 0)
    found = {r["item"]: r["share"] for r in walk_shares(
        spark.createDataFrame(links, "member string, item bigint"), start).collect()}
    assert found == pytest.approx(exact(links, start), rel=1e-3)


def test_a_step_moves_no_links_between_tasks(spark):
    links = closeness._by_member(spark.createDataFrame(random_links()[0], "member string, item bigint"))
    sizes = links.groupBy("item").agg(F.count("*").alias("members"))
    sizes.count()
    step = closeness._arrivals(links, sizes, sizes.withColumn("now", F.lit(1.0)), 0.85, copied=True)
    step.collect()
    plan = step._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(member" in line]
    links.unpersist()
    # Links are dealt out when they are first made distinct and kept, never by a step.
    assert "InMemoryTableScan" in plan
    assert all("hashpartitioning(member#" in line and ("REPARTITION_BY_NUM" in line or ", item#" in line) for line in moved)


def test_unknown_member_and_empty_links_give_no_rows(spark):
    links = spark.createDataFrame([("a", 1)], "member string, item bigint")
    assert walk_shares(links, "b").collect() == []
    assert walk_shares(links.limit(0), "a").collect() == []
