"""Corpus operators against brute force, exact round trips and odd rows.

All texts here are made up for the tests.
"""

import random
import re
import zlib

import numpy as np
import pytest
import regex

from recprep.llm import (
    decontaminate, jaccard, language, line_runs, main_text, packing, preferences, quality, surrogates, token_counts,
)
from recprep.llm.common import tokenizer_file
from recprep.llm.components import components

ODD = [(None, None, "x"), (1, "", "x"), (2, "one", "x"), (2, "one", "x"), (None, "one two", "x"), (3, " \t\n ", "x")]
SCHEMA = "doc_id long, text string, extra string"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(words))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("rows", [ODD, []])
def test_odd_rows_have_a_defined_result(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([(1, None), (2, "")], "item_id long, text string")
    n = len(rows)
    assert packing.pack(df).count() == n
    assert jaccard.similar_components(df).count() == n
    assert quality.judge(df).filter("NOT kept").count() == n
    assert line_runs.drop_repeated_runs(df).count() == n
    assert token_counts.count_tokens(df).count() == n
    assert language.identify(df, {}).filter("lang_pred = 'und'").count() == n
    assert decontaminate.drop_leaks(df, items).count() == n
    assert surrogates.replace_personal_data(df, "key").filter("n_replaced = 0").count() == n


def test_packed_pieces_are_whole_and_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    texts = [prose(i, 5 + 37 * i) for i in range(12)] + ["a  b\n\n  c   d", "<|endoftext|>'LL 's \U0001d4b3", "a  <|endoftext|>  b <|endoftext|>"]
    model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = packing.pack(docs(spark, texts), size=256).collect()
    used = {}
    for doc_id, text in enumerate(texts):
        ids = np.array(model.encode(text, add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == [0, *np.cumsum([r["length"] for r in pieces])[:-1]]
        assert sum(r["length"] for r in pieces) == len(ids)
        assert all(r["length"] == 256 for r in pieces[1:])
        assert all(zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in pieces)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 256


def test_edit_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(200):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(low, 15))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        assert decontaminate.Myers(pattern).distance(text) == min(row)


def test_edited_leaks_are_found_and_clean_texts_stay(spark):
    item = prose(50, 40)
    edited = item[:60].upper() + "zz" + item[60:150] + item[152:]
    df = docs(spark, [prose(1, 80), f"{prose(2, 30)}, {edited}! {prose(3, 30)}", item])
    benchmark = spark.createDataFrame([(7, item), (7, item)], "item_id long, text string")
    found = {r["doc_id"]: r["distance"] for r in decontaminate.find_leaks(df, benchmark).collect()}
    assert found == {1: 4, 2: 0}
    assert [r["doc_id"] for r in decontaminate.drop_leaks(df, benchmark).collect()] == [0]


def test_edited_leaks_of_repetitive_items_are_found():
    rng = random.Random(5)
    for _ in range(300):
        item = decontaminate.normal(" ".join(rng.choices(("ab", "ba", "aba", "c"), k=20)))
        edits = decontaminate.budget(item, 0.1)
        copy = list(item)
        for _ in range(edits):
            copy[rng.randrange(len(copy) // 2)] = rng.choice("abx")
        text = decontaminate.normal(f"before {''.join(copy)} after")
        distance = decontaminate.Myers(item).distance(text)
        assert decontaminate.Matcher([(7, item)], 0.1).search(text) == ({0: distance} if distance <= edits else {})


def test_short_items_are_found_unless_left_out(spark):
    df = docs(spark, ["They said: forty-two!", "Forty twofold", None])
    items = spark.createDataFrame([(1, "Forty two."), (2, "?!")], "item_id long, text string")
    assert [tuple(r)[:3] for r in decontaminate.find_leaks(df, items).collect()] == [(0, 1, 0)]
    assert decontaminate.find_leaks(df, items, min_chars=20).count() == 0


def test_later_line_runs_go_and_originals_stay(spark):
    run = "\n".join(prose(i, 20) for i in range(4))
    periodic = "\n".join(["one two"] * 40 + [prose(9, 60)])
    texts = [f"first\n{run}\nlast", f"{prose(5, 60)}\n{run}", run, "short\nshort", periodic]
    rows = {r["doc_id"]: r["text"] for r in line_runs.drop_repeated_runs(docs(spark, texts)).collect()}
    assert rows[0] == texts[0] and rows[1] == prose(5, 60) and rows[2] == "" and rows[3] == texts[3]
    assert rows[4].endswith(prose(9, 60))


def test_copies_within_a_text_leave_the_original_whole(spark):
    # The shortest run of 50 words has 25 lines.
    texts = ["\n".join(["one two"] * n) for n in (40, 50, 90)]
    for text, lines in zip(texts, (40, 25, 25), strict=True):
        [row] = line_runs.drop_repeated_runs(docs(spark, [text])).collect()
        assert row["text"] == "\n".join(["one two"] * lines)


def test_repeated_runs_go_up_to_their_last_line(spark):
    run = "\n".join([prose(1, 3), prose(2, 60), "a short line", "", "and another"])
    texts = [f"before\n{run}\nafter", f"other\n{run}\nend", run]
    rows = {r["doc_id"]: r["text"] for r in line_runs.drop_repeated_runs(docs(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: "other\nend", 2: ""}


@pytest.mark.parametrize("links_in_partition", [5, 500_000])
def test_components_follow_chains(spark, monkeypatch, links_in_partition):
    monkeypatch.setattr("recprep.llm.components.LINKS", links_in_partition)
    links = [(i, i + 1) for i in range(20)] + [(40, 30), (30, 30), (40, 30)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 40: 30}


@pytest.mark.parametrize("tile_shingles", [300, jaccard.TILE_SHINGLES])
def test_similar_documents_match_brute_force(spark, monkeypatch, tile_shingles):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", tile_shingles)
    rng = random.Random(4)
    texts = []
    for group in range(12):
        words = prose(group, 120).split()
        for edits in (0, 0, 1, 2, 4, 6):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
             jaccard.similar_components(docs(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert jaccard.drop_similar(docs(spark, texts)).count() == len(set(group))


def test_quality_measures_and_votes(spark):
    repeated = "one two three four one two three"
    good = [prose(i, 120) for i in range(60)]
    noisy = [re.sub(" ", "*** ", prose(100 + i, 120)) for i in range(12)]
    rows = quality.judge(docs(spark, [repeated, "a\na\n\n\nb #|", *good, *noisy])).orderBy("doc_id").collect()
    assert rows[0]["n_repeat_words"] == 6 and rows[0]["base_failed"]
    assert [rows[1][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")] == [4, 5, 2, 1]
    assert all(r["kept"] for r in rows[2:62]) and not any(r["kept"] for r in rows[62:])


def test_token_counts_match_the_tokenizer():
    from tokenizers import Tokenizer, models

    pieces = token_counts.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    worst = min(pieces.values())
    vocabulary = [("<unk>", worst), *[(f"<0x{i:02X}>", worst) for i in range(256)], *pieces.items()]
    model = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    counts = token_counts.WordCounts(pieces)
    for text in [prose(1, 200), " a  b   c\n\n d ", "€\U0001d4b3 日本語 x", "trail  "]:
        assert counts.count(text) == len(model.encode("▁" + text.replace(" ", "▁")).ids)


def test_held_out_languages(spark):
    def text(letters, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))

    rows = [(text(x, i), x) for i in range(40) for x in ("abcde", "cdefg")]
    model = language.fit_prototypes(spark.createDataFrame(rows[:60], "text string, lang string"))
    found = language.identify(spark.createDataFrame(rows[60:], "text string, lang string"), model).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in found)


def test_surrogates_keep_form_identity_and_distinctness(spark):
    mails = [f"user.{i}@mail.example.com" for i in range(40)]
    phones = [f"+1 (437) 555-{i:04d}" for i in range(40)]
    text = "Mrs Anna Smith wrote; " + ", ".join(mails + phones + ["10.0.0.1"])
    first, second = (r["text"] for r in surrogates.replace_personal_data(docs(spark, [text, text]), "key").collect())
    new = [x for x in re.split(", |; ", first)[1:]]
    assert first == second and len(set(new)) == 81 and not set(new) & {*mails, *phones, "10.0.0.1"}
    assert all(re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", x) for x in new[40:80])
    assert first.startswith("Mrs ") and "Smith" not in first


def test_surrogates_follow_a_person_through_the_text(spark):
    # Made-up people and numbers.
    texts = [
        "Mrs Anna Smith wrote. Anna Smith left. Mrs Smith came. SMITH's and Smith's annals.",
        "Dr. Lee O'Brien-Katz met Mr Смирнов and Κυρία Μαρία Παππά; O'Brien-Katz, Смирнов, Παππά.",
        "Call 555-123-4567, (555) 123-4567 or +44 20 7946 0958; 078-05-1120. Anna is not named here.",
        None, "Mr", "Miss  Anna", "Mr Smith stays Smith",
    ]
    rows = [r["text"] for r in surrogates.replace_personal_data(docs(spark, texts), "key").orderBy("doc_id").collect()]
    name = r"(\p{Lu}\p{Ll}+)"
    given, family, capitals = regex.fullmatch(
        rf"Mrs {name} {name} wrote\. \1 \2 left\. Mrs \2 came\. ([A-Z]+)'s and \2's annals\.", rows[0]).groups()
    assert capitals == family.upper() and given.endswith("a") and not {given, family} & {"Anna", "Smith"}
    assert rows[6] == f"Mr {family} stays {family}"
    latin, greek = r"[A-Z][a-z]+", r"\p{Greek}+"
    assert regex.fullmatch(
        rf"Dr\. {latin} ({latin}) met Mr (\p{{Cyrillic}}+) and Κυρία {greek} ({greek}); \1, \2, \3\.", rows[1])
    assert not regex.search("Lee|Brien|Katz|Смирнов|Μαρία|Παππά", rows[1])
    assert regex.fullmatch(
        r"Call \d{3}-\d{3}-\d{4}, \(\d{3}\) \d{3}-\d{4} or \+44 \d\d \d{4} \d{4}; \d{3}-\d\d-\d{4}\. Anna is not named here\.", rows[2])
    assert not regex.search("123.4567|7946 0958|078-05", rows[2])
    assert rows[3:6] == texts[3:6]


def test_surrogates_stay_distinct_where_few_are_free(spark):
    # Made-up secrets: all 60 that keep the form of any one of them.
    secrets = [f"{'-' * 24}{letter}{digit}" for letter in "abcdef" for digit in range(10)]
    mail = "someone@mail.example.com"
    texts = [" ".join([*secrets, mail]), " ".join([mail, *secrets[::-1]]), "none", None]
    rows = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs(spark, texts), "key").collect()}
    first, second = rows[0]["text"].split(" "), rows[1]["text"].split(" ")
    assert len(set(first)) == 61 and not set(first) & {*secrets, mail}
    assert second == [first[-1], *first[-2::-1]] and rows[2]["text"] == "none" and rows[3]["text"] is None


@pytest.mark.parametrize("total", [20_001, 10**8, 10**11, 10**15])
def test_language_sample_keeps_its_size_at_any_scale(total):
    share = (language.hash_limit(20_000, total) + 2**63) / 2**64
    assert share * total == pytest.approx(20_000, rel=1e-3)


def test_surrogates_leave_columns_of_any_name_alone(spark):
    # Made-up address.
    df = spark.createDataFrame([("a@b.example", "own", 1, "x"), ("plain", None, 2, "y")], "text string, found string, gaps int, row string")
    rows = {r["gaps"]: r for r in surrogates.replace_personal_data(df, "key").collect()}
    assert (rows[1]["found"], rows[1]["row"], rows[1]["n_replaced"]) == ("own", "x", 1) and "a@b" not in str(rows[1])
    assert tuple(rows[2]) == ("plain", None, 2, "y", 0)


def test_preferences_share_one_prompt(spark):
    turn = "array<struct<role: string, text: string>>"
    ask, good, bad = ("user", "Why? <|end|>"), ("assistant", "Because."), ("assistant", "No.")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask], [ask]), (3, None, [ask]), (4, [good], [bad])]
    found = {r["pair_id"]: r for r in preferences.format_preferences(
        spark.createDataFrame(rows, f"pair_id long, chosen {turn}, rejected {turn}")).collect()}
    first = found[1]
    (span,) = first["chosen_train"]
    assert first["prompt"] == "<|user|>\nWhy? < |end|><|end|>\n" and first["n_shared"] == 1
    assert first["chosen"][span["start"]:span["end"]] == "Because.<|end|>"
    assert found[2]["chosen"] == found[2]["rejected"] == "" and found[3]["n_shared"] == found[4]["n_shared"] == 0


@pytest.mark.parametrize("start", [
    "<html><head><meta charset=utf-8><title>Name</title><script>'<p>'</script><body>", "<head><title>Name</title>\n",
    "<head><title>Name</title></head><body><svg class=icon />", "<head><title>Name</title></head><body><button>"])
def test_open_elements_leave_the_rest_of_the_page(start):
    nodes = main_text.parse(f"{start}<main><p>A paragraph.</p><svg><text>Drawn</text></svg><p>Another.</p></main>")
    assert [node.text for node in nodes if node.text] == ["A paragraph.", "Another."]


def test_main_text_leaves_out_the_rest_of_the_page():
    page = """<body><header><a href=/>Home</a></header><div class="cookie-notice">We use cookies.</div>
    <main><h1>Title &amp; more</h1><p>A first   paragraph that is long enough.</p><div class="ad">Buy now!</div>
    <p>A second one<br>here.</p></main><section id="comments"><p>I liked this a lot, thanks for it.</p></section>
    <footer>Legal</footer></body>"""
    assert main_text.main_texts([page, None, ""]) == [
        "Title & more\nA first paragraph that is long enough.\nA second one here.", "", ""]
    rng = random.Random(77)
    pages = [main_text.generated_page(rng) for _ in range(60)]
    right = sum(set(t.split("\n")) == m for t, (_, m) in zip(main_text.main_texts([p for p, _ in pages]), pages, strict=True))
    assert right >= 54


def test_main_text_of_common_page_forms():
    # Made-up pages.
    said = [f"{prose(i, 12 + 5 * i).capitalize()}." for i in range(12)]
    body = "".join(f"<p>{t}</p>" for t in said)
    linked = f"<p>{prose(30, 9)} <a href='/x'>{prose(31, 5)}</a> {prose(32, 8)}.</p>"
    flat = f"{prose(30, 9)} {prose(31, 5)} {prose(32, 8)}."
    menu = "<nav><ul><li><a href=/>Home</a></li><li><a href=/b>Blog</a></li></ul></nav>"
    talk = "".join(f"<p>{prose(40 + i, 14)}.</p>" for i in range(4))
    all_said = "\n".join(said)
    forms = {
        f"<html><body>{body}</body></html>": all_said,
        f"<body>{menu}<article><header><h1>A plain title</h1></header>{body}</article></body>": f"A plain title\n{all_said}",
        f"<body>{menu}<main><h1>Links</h1>{body}{linked}</main></body>": f"Links\n{all_said}\n{flat}",
        f"<body>{menu}<article><h1>Talk</h1>{body}</article><div class='zone7'>{talk}</div></body>": f"Talk\n{all_said}",
    }
    assert main_text.main_texts(list(forms)) == list(forms.values())
