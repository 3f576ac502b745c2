"""Preparation of reviews for preference models against plain Python; all rows are made up."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from math import sqrt

import pytest
from recprep.operators.itemsets import frequent_sets
from recprep.operators.negatives import draw_unseen
from recprep.operators.periods import period_estimates, summarise_months
from recprep.operators.sessions import activity_sessions
from recprep.operators.together import most_shared
from recprep.plans import refresh
from recprep.streaming.sessions import read_sessions, start_sessions


def reviews(seed, rows):
    rng = random.Random(seed)
    return [(rng.choice(["a", "b", "c", None]), rng.choice([1, 1, 1, 2, 3, None]),
             rng.choice([None, *[date(2024, 1, d) for d in range(1, 9)]]), rng.choice([True, False, None]),
             rng.choice([None, 0.5, 2.0, 10.25]), i) for i in range(rows)]


REVIEWS = "user_id string, app_id long, date date, is_recommended boolean, hours float, review_id long"


@pytest.mark.parametrize("k", [1, 3, 10])
def test_most_shared_equals_a_comparison_of_all_pairs(spark, k):
    rng = random.Random(4)
    # Ten members hold most items; items are from one to hundreds of members wide.
    links = {(f"busy{m}", i) for m in range(10) for i in range(120) if rng.random() < 0.6}
    links |= {(f"m{int(rng.paretovariate(0.7)) % 300}", i) for i in range(100) for _ in range(rng.choice([0, 1, 3, 20, 300]))}
    fans = defaultdict(set)
    for member, item in links:
        fans[item].add(member)
    expected = set()
    for item, own in fans.items():
        near = sorted((-len(own & f) / len(own | f), other, len(own & f)) for other, f in fans.items()
                      if other != item and own & f)[:k]
        expected |= {(item, other, common, round(-s, 9), rank) for rank, (s, other, common) in enumerate(near, 1)}
    rows = [*links, *list(links)[:50], (None, 3), ("x", None)]
    found = most_shared(spark.createDataFrame(rows, "member string, item long").repartition(3), k).collect()
    assert {(r[0], r[1], r[2], round(r[3], 9), r[4]) for r in found} == expected and len(found) == len(expected)


def test_most_shared_without_links(spark):
    assert most_shared(spark.createDataFrame([("a", 1), ("b", 2)], "member string, item long")).count() == 0
    assert most_shared(spark.createDataFrame([], "member string, item long")).count() == 0


def test_spans_of_months_are_estimated_from_their_summaries(spark):
    rng = random.Random(6)
    rows = [(date(2020 + m // 12, m % 12 + 1, rng.randint(1, 28)), f"u{rng.randrange(40 * m + 5)}")
            for m in range(20) if m != 7 for _ in range(150 * m + 3)]
    seen = defaultdict(set)
    for day, user in rows:
        seen[day.replace(day=1)].add(user)
    months = summarise_months(spark.createDataFrame([*rows, (None, "x")], "day date, user string"), "day", "user")
    found = period_estimates(months).collect()
    assert len(found) == 19 * 20 // 2
    for first, last, members in found:
        exact = len(set().union(*(users for m, users in seen.items() if first <= m <= last)))
        assert abs(members - exact) <= (0.05 * exact if exact >= 20 else 1)


def test_unseen_items_are_drawn_in_proportion_to_their_users(spark):
    rng = random.Random(8)
    rows = [(f"u{u}", i, rng.random() < 0.7) for u in range(3000) for i in range(12) if rng.random() < (i + 1) / 14]
    rows += [("all", i, True) for i in range(12)] + [(None, 1, True), ("u1", None, True)]
    df = spark.createDataFrame(rows, "user_id string, item long, liked boolean")
    found = [tuple(r) for r in draw_unseen(df, 1).collect()]
    seen, users = defaultdict(set), Counter()
    for user, item, _ in rows:
        if user and item is not None and item not in seen[user]:
            seen[user].add(item)
            users[item] += 1
    liked = {(u, i) for u, i, good in rows if good and u and i is not None and len(seen[u]) < 12}
    assert {(u, i) for u, i, _ in found} == liked and len(found) == len(liked)
    assert all(drawn not in seen[u] for u, _, drawn in found)
    expected = Counter()
    for user, _, _ in found:
        rest = {i: users[i] for i in range(12) if i not in seen[user]}
        for i, n in rest.items():
            expected[i] += n / sum(rest.values())
    drawn = Counter(i for _, _, i in found)
    assert all(abs(drawn[i] - e) <= 6 * sqrt(e + 1) for i, e in expected.items())
    again = {tuple(r) for r in draw_unseen(df.union(df).repartition(5), 1).collect()}
    assert again == set(found) != {tuple(r) for r in draw_unseen(df, 2).collect()}


def test_frequent_sets_equal_a_count_of_all_sets(spark):
    rng = random.Random(9)
    baskets = [[x for x in "abcdefg" if rng.random() < 0.45] for _ in range(140)] + [[]] * 20
    found = frequent_sets(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), percent=5).collect()
    held = Counter(s for b in baskets for n in range(1, 8) for s in combinations(b, n))
    assert {tuple(r["items"]): r["baskets"] for r in found} == {s: n for s, n in held.items() if len(s) > 1 and n >= 8}
    for r in found:
        expected = 1.0
        for item in r["items"]:
            expected *= held[item,] / 160
        assert r["lift"] == pytest.approx(r["baskets"] / 160 / expected)


def test_streamed_sessions_equal_those_of_the_stored_table(spark, scratch):
    rng = random.Random(10)
    start = datetime(2024, 1, 1, 22)
    rows = [(i, rng.choice([1, 2, None]), start + timedelta(minutes=rng.choice([10, 30]) * rng.randrange(90)))
            for i in range(60)]
    rows += rows[:10] + [(99, 1, None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp_ntz")
    for part in range(3):
        spark.createDataFrame(rows[part::3], df.schema).coalesce(1).write.parquet(f"{scratch}/src/{part}")
        stream = spark.readStream.schema(df.schema).parquet(f"{scratch}/src/*")
        start_sessions(stream, f"{scratch}/log", f"{scratch}/ckpt").awaitTermination()
    stored = {tuple(r) for r in activity_sessions(df).collect()}
    assert {tuple(r) for r in read_sessions(spark, f"{scratch}/log").collect()} == stored
    times = sorted({(r[2], r[0]) for r in rows if r[1] == 1 and r[2]})
    breaks = sum(b[0] - a[0] > timedelta(minutes=30) for a, b in zip(times, times[1:]))
    own = [s for s in stored if s[0] == 1]
    assert len(own) == breaks + 1 and sum(s[3] for s in own) == len(times)


def test_new_rows_are_compared_in_one_read_of_the_earlier_ones(spark, scratch):
    schema = "app_id bigint, hours float, review_id string"
    earlier = [(1, 0.0, "a"), (None, None, "b"), (2, 1.5, "c"), (2, 1.5, "c")]
    spark.createDataFrame(earlier, schema).write.parquet(f"{scratch}/earlier")
    added = [(1, 0.5, "a"), (None, 1.0, "b"), (3, None, "d"), (3, None, "d"), (None, None, None)]
    known = [(1, -0.0, "a"), (None, None, "b"), (2, 1.5, "c")]
    merged = refresh._with_added(spark.read.parquet(f"{scratch}/earlier"), spark.createDataFrame(added + known, schema))
    assert Counter(map(tuple, merged.collect())) == Counter(earlier + added)
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    dealt = merged._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert dealt.count("Exchange hashpartitioning") == 1
    assert refresh._with_added(*[spark.createDataFrame([], schema)] * 2).count() == 0
