"""Tags are rewritten by the synonyms; metadata lines are judged exactly."""

import re
from collections import Counter

import pytest

from recprep.operators.tagging import normalize_tags, tag_mapping
from recprep.sources.feed import judge_lines, split_feed


def test_lists_equal_a_plain_rewrite(spark, sf01):
    meta = spark.read.parquet(f"{sf01}/games_metadata.parquet")
    syn = spark.read.parquet(f"{sf01}/tag_synonyms.parquet")
    renamed = {}
    for r in syn.where("tag_key IS NOT NULL").collect():
        renamed[r["tag_key"]] = min(r["synonym"], renamed.get(r["tag_key"], r["synonym"]))

    def final(raw):
        key = re.sub(r"[\s-]+", "-", raw.lower().strip())
        return renamed.get(key, key)

    rows = meta.select("app_id", "tags").collect()
    want = sorted((str(r["app_id"]), [final(t) for t in r["tags"] or [] if t not in (None, "", "NA")]) for r in rows)
    got = normalize_tags(meta.select("app_id", "tags"), syn).collect()
    assert sorted((str(r["app_id"]), r["tags"]) for r in got) == want
    raw = Counter(t for r in rows for t in r["tags"] or [] if t not in (None, "", "NA"))
    assert {r["raw_tag"]: (r["tag"], r["occurrences"]) for r in tag_mapping(meta, syn).collect()} == {
        t: (final(t), n) for t, n in raw.items()}


def test_chained_synonyms_are_not_followed(spark):
    meta = spark.createDataFrame([(1, ["Rogue Lite", "roguelike", None, "NA"]), (2, None), (3, ["NA"]), (3, ["NA"])],
                                 "app_id bigint, tags array<string>")
    # A key given twice takes the smaller synonym; a NULL key matches nothing.
    syn = spark.createDataFrame([("rogue-lite", "roguelike"), ("roguelike", "Rogue-like"), ("roguelike", "x"), (None, "y")],
                                "tag_key string, synonym string")
    rows = sorted((r["app_id"], r["tags"]) for r in normalize_tags(meta, syn).collect())
    assert rows == [(1, ["roguelike", "Rogue-like"]), (2, []), (3, []), (3, [])]


# Invented feed lines, one per way a line can be good or bad.
LINES = [
    ('{"app_id": 1, "description": "a\\u00e9", "tags": ["x", null]}', True),
    ('{"tags": [], "app_id": 2}', True),
    ('{"app_id": null, "description": null, "tags": null, "extra": {"k": 1}}', True),
    (' {"app_id": 3} ', True),
    ('{"app_id": "4"}', False),
    ('{"app_id": 4.0}', False),
    ('{"app_id": 99999999999999999999}', False),
    ('{"tags": "Indie"}', False),
    ('{"tags": ["a", 1]}', False),
    ('{"description": 5}', False),
    ('{bad', False),
    ('', False),
    ('null', False),
    ('[1, 2]', False),
    ('{"app_id": 5, "description": "cut', False),
]


def test_feed_judgement(spark):
    df = spark.createDataFrame([(line, "f.jsonl") for line, _ in LINES], "line string, source_file string")
    good, bad = split_feed(df)
    good_rows = good.collect()
    assert sorted(r["line"] for r in bad.collect()) == sorted(line for line, ok in LINES if not ok)
    assert len(good_rows) == sum(ok for _, ok in LINES)
    first = [r for r in good_rows if r["app_id"] == 1][0]
    assert first["description"] == "aé" and first["tags"] == ["x", None]
    assert "_corrupt_record" not in good.columns


@pytest.mark.parametrize("line,good", [
    ('{"app_id": 1}', True), ('{"app_id": 1}\t', True), ('{"app_id": 1}\r', True),
    ('{"app_id": 1}{"app_id": 2}', False), ('{"app_id": 3} junk}', False),
    ('{"app_id": 1}, "more": {"app_id": 2}', False), ('[{"app_id": 1}]', False), ("null", False), ("", False),
])
def test_a_line_holds_exactly_one_record(spark, line, good):
    from recprep.sources.feed import judge_lines

    assert judge_lines(spark.createDataFrame([(line,)], "line string")).first()["_good"] is good


def test_a_line_cannot_forge_its_end(spark):
    # Made-up lines: only the first is one JSON object.
    lines = ['{"app_id":1}', '{"app_id":1},"line_end":true}', '{"app_id":1}}', '{"app_id":1} {"app_id":2}', '{"app_id":1},"x":{}']
    df = spark.createDataFrame([(x, "f") for x in lines], "line string, source_file string")
    assert [r["line"] for r in judge_lines(df).where("_good").collect()] == lines[:1]
