"""Spelling variants against a comparison of all pairs; all words are made up."""

import random
import re
import zlib
from collections import Counter

import pytest

from recprep.llm.spelling import document_words, spelling_forms


def single_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def brute_force(words, ratio=2):
    near = {w: [v for v in words if single_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= ratio * words[w] else None
    rows = set()
    for w in words:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "a"])
def test_equals_a_comparison_of_all_pairs(spark, letters):
    rng = random.Random(5)
    words = {"".join(rng.choices(letters, k=rng.randint(1, 9))): rng.choice([1, 2, 3, 5, 8, 40, 100]) for _ in range(500)}
    df = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    found = [tuple(r) for r in spelling_forms(df).collect()]
    assert len(found) == len(words)
    assert set(found) == brute_force(words)


def test_odd_words(spark):
    long = "ab" * 4000
    rows = [(None, 3), ("", 3), ("x", None), ("same", 2), ("same", 3), (long, 5), (long[1:], 1), ("\U0001d4b3a", 1), ("a", 2)]
    df = spark.createDataFrame(rows, "word string, n long")
    found = {r["word"]: r for r in spelling_forms(df).collect()}
    assert found.keys() == {"same", long, long[1:], "\U0001d4b3a", "a"}
    assert found["same"]["n"] == 5 and found["same"]["form"] is None
    assert found[long[1:]]["root"] == long and found["\U0001d4b3a"]["form"] == "a"
    assert spelling_forms(df.limit(0)).count() == 0


def test_words_are_counted_with_their_noise(spark):
    texts = ["Straße über ÉTÉ été", "one ONE one一two \U0001d4b3x", None, "", "alpha beta gamma delta " * 50] * 8
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    for noise in (None, 3):
        expected = Counter()
        for doc, text in enumerate(texts):
            for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
                h = zlib.crc32(f"{doc}:{word}".encode())
                if noise and h % noise == 0:
                    word = word[:h % len(word)] + word[h % len(word) + 1:]
                expected[word] += 1
        assert {r["word"]: r["n"] for r in document_words(df, noise).collect()} == expected
