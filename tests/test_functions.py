"""Column functions on small hand-built rows, including awkward values."""

import math

import pytest
from pyspark.sql import functions as F

from recprep.functions.casts import parse_as
from recprep.functions.encoding import RATING_LABELS, decode_ordinal, encode_ordinal
from recprep.functions.presence import value_present
from recprep.functions.tags import normalize_tag_list, tag_key
from recprep.functions.text import prepare_text, tags_to_text
from recprep.functions.vectors import to_float32


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_presence_strings(spark):
    df = one_col(spark, [None, "", "   ", "\t", "NA", " ", "x"], "string")
    got = [r[0] for r in df.select(value_present(F.col("v"), df.schema["v"].dataType)).collect()]
    assert got == [False, False, False, True, True, True, True]


def test_presence_lists_maps_structs(spark):
    df = spark.createDataFrame(
        [([], {}, None), (None, None, None), ([None], {"a": None}, (None,)), (["a"], {"k": 1}, (1,))],
        "a array<string>, m map<string,int>, s struct<x:int>",
    )
    rows = df.select(*[value_present(F.col(c), df.schema[c].dataType).alias(c) for c in df.columns]).collect()
    assert [tuple(r) for r in rows] == [
        (False, False, False), (False, False, False), (True, True, True), (True, True, True)]


def test_presence_numbers(spark):
    df = spark.createDataFrame([(0, False, float("nan")), (None, None, None)], "i int, b boolean, d double")
    rows = df.select(*[value_present(F.col(c), df.schema[c].dataType) for c in df.columns]).collect()
    assert tuple(rows[0]) == (True, True, True)
    assert tuple(rows[1]) == (False, False, False)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_casts(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = one_col(spark, ["12", " 12 ", "+5", "-1", "12.7", "1.5e3", "n/a", "3000000000", "", None,
                             "\t7\n", "0x10"], "string")
        ints = [r[0] for r in df.select(parse_as(F.col("v"), "int")).collect()]
        assert ints == [12, 12, 5, -1, None, None, None, None, None, None, 7, None]
        longs = [r[0] for r in df.select(parse_as(F.col("v"), "bigint")).collect()]
        assert longs[7] == 3000000000
        floats = one_col(spark, ["19.99", "1.5e3", ".5", "5.", "free", "inf", "NaN", "1.5f", "1e39", " 2 "],
                         "string").select(parse_as(F.col("v"), "float")).collect()
        got = [r[0] for r in floats]
        assert got[0] == pytest.approx(19.99, rel=1e-6)
        assert got[1:4] == [1500.0, 0.5, 5.0]
        assert got[4:9] == [None, None, None, None, None]
        assert got[9] == 2.0
        dates = one_col(spark, ["2020-01-15", "2020-02-30", "2019-13-01", "2020-1-5", "2020", " 2021-06-01 "],
                        "string").select(parse_as(F.col("v"), "date").cast("string")).collect()
        assert [r[0] for r in dates] == ["2020-01-15", None, None, None, None, "2021-06-01"]
        bools = one_col(spark, ["true", "TRUE", "t", "Yes", "y", "1", "false", "F", "no", "N", "0", "unknown",
                                "maybe", None], "string").select(parse_as(F.col("v"), "boolean")).collect()
        assert [r[0] for r in bools] == [True] * 6 + [False] * 5 + [None] * 3
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_rating_codes(spark):
    values = list(RATING_LABELS) + ["mixed", " Mixed", "Unrated", None]
    df = one_col(spark, values, "string").select(encode_ordinal(F.col("v")).alias("c"))
    assert [r[0] for r in df.collect()] == list(range(9)) + [None] * 4
    back = spark.range(-1, 10).select(decode_ordinal(F.col("id").cast("int"))).collect()
    assert [r[0] for r in back] == [None] + list(RATING_LABELS) + [None]


TAG_CASES = [
    (None, {}, []),
    (["NA", "", None], {}, []),
    (["na", " NA ", " "], {}, ["na", "na", ""]),
    (["- Indie -", "Point & Click"], {}, ["-indie-", "point-&-click"]),
    (["\tSci Fi\n", "a\u001fb"], {}, ["sci-fi", "a-b"]),
    (["Co op", "RPG"], {"co-op": "Team Play"}, ["Team Play", "rpg"]),
    (["A", "B"], {"a": "b", "b": "c"}, ["b", "c"]),
    (["　Open World ", "x--y", "N/A"], {}, ["open-world", "x-y", "n/a"]),
]


@pytest.mark.parametrize("tags,synonyms,expected", TAG_CASES)
def test_tag_lists(spark, tags, synonyms, expected):
    df = spark.createDataFrame([(tags,)], "t array<string>")
    syn = F.create_map(*[x for k, v in synonyms.items() for x in (F.lit(k), F.lit(v))]) if synonyms else None
    assert df.select(normalize_tag_list("t", syn)).first()[0] == expected


def test_tag_keys(spark):
    expected = {
        " Open  World": "open-world", "Co - op": "co-op", " Rogue-Lite\u0085": "rogue-lite",
        "\u00c4\u00d6\u00dc  \u00df": "\u00e4\u00f6\u00fc-\u00df", "a\u200bb": "a\u200bb",
        "--x--": "-x-", "\x1c y \x1f": "y",
    }
    rows = one_col(spark, list(expected), "string").select("v", tag_key(F.col("v")).alias("key")).collect()
    assert {r["v"]: r["key"] for r in rows} == expected


def test_encoder_texts(spark):
    df = spark.createDataFrame(
        [("  Build a city. ", ["open-world", "co-op"]), (None, None), ("　x ", []), (" ", ["", "a"])],
        "d string, t array<string>")
    rows = df.select(prepare_text("d"), tags_to_text("t")).collect()
    assert [tuple(r) for r in rows] == [("Build a city.", "open-world, co-op"), ("", ""), ("x", ""), ("", ", a")]


def test_vector_narrowing(spark):
    df = spark.createDataFrame([([0.1, None, float("nan")],), (None,), ([1e40],)], "v array<double>")
    rows = [r[0] for r in df.select(to_float32("v")).collect()]
    assert rows[0][0] == pytest.approx(0.1, rel=1e-7) and rows[0][1] is None and math.isnan(rows[0][2])
    assert rows[1] is None
    assert rows[2][0] == float("inf")
