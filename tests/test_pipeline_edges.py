"""The pipeline on a handful of invented rows covering every cleaning rule."""

import pytest

GAMES = [
    ("1", "Alpha", "2020-01-15", "true", "false", "false", "Very Positive", "90", "1200", "7.5", "10.0", "25.0", "true"),
    ("1", "Alpha", "2020-01-15", "true", "false", "false", "Very Positive", "90", "1200", "7.5", "10.0", "25.0", "true"),
    ("2", "Beta", "2021-06-01", "true", "true", "true", "Negative", "20", "15", "0.0", "0.0", "0.0", "false"),
    ("3", "Gamma", "2020-02-30", "true", "false", "false", "Unrated", "50", "n/a", "5.0", "5.0", "0.0", "true"),
    ("4", None, "2019-03-03", "true", "false", "false", "Mixed", "55", "40", "1.0", "1.0", "0.0", "true"),
    ("5", "Epsilon", "2022-11-20", "false", "true", "false", "Mostly Negative", "30", "80", "20.0", "20.0", "0.0",
     "false"),
]
META = [
    (1, "  Build a city. ", ["Open  World", "open-world", "NA", "", None, "Co - op"]),
    (2, " ", ["Puzzle"]),
    (3, "Dig.", ["NA"]),
    (5, "Race.", []),
    (9, "Orphan.", ["RPG"]),
]
REVIEWS = [
    ("1", "0", "0", "2022-01-01", "true", "10.5", "u1", "r1"),
    ("1", "0", "0", "2022-01-01", "true", "10.5", "u1", "r1"),
    ("1", "2", "0", "2022-02-01", "false", "1.5", "u1", "r2"),
    ("2", "0", "1", "2022-03-01", "maybe", "bad", "u1", "r3"),
    ("x", "0", "0", "2022-04-01", "true", "4.0", "u2", "r4"),
    ("2", "0", "0", "2022-05-01", "true", None, "u3", "r5"),
    ("3", "0", "0", "2022-06-01", "true", "2.0", "u9", "r6"),
]
USERS = [("u1", "6", "3"), ("u2", "0", "1"), ("u3", "4", "1"), ("u4", None, "2")]


def test_second_metadata_row_fans_out(spark):
    from recprep.operators.activity import catalogue

    games = spark.createDataFrame([(1, "A"), (None, "B")], "app_id bigint, title string")
    meta = spark.createDataFrame([(1, "x", ["a"]), (1, "y", ["b"]), (7, "z", [])],
                                 "app_id bigint, description string, tags array<string>")
    rows = sorted((r["app_id"] or 0, r["description"] or "") for r in catalogue(games, meta).collect())
    assert rows == [(0, ""), (1, "x"), (1, "y")]


class ShortEncoder:
    """Claims a width of 4 but returns 3 values: made up to break a run."""

    dim = 4

    def load(self):
        import numpy as np

        return lambda texts: np.ones((len(texts), 3), dtype=np.float32)
