"""Replace personal data in texts by made-up values of the same form.

A value gets the same replacement wherever it occurs, and different values
get different ones. Digits are permuted by a keyed Feistel network, which
cannot map two numbers to one. Words are drawn from a keyed hash, letter by
letter in their own script. The replacements of the whole corpus are checked
before they are used, and values whose replacement is taken get another one.

A title gives a person away. Each word of the name after it is a value of its
own and is replaced wherever it stands in that text, so "Mrs Anna Smith",
"Anna" and "Mrs Smith" remain one person.
Everything runs as SQL expressions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.llm.common import settle
from recprep.sources.tables import read_table

#: Titles that announce a person, by the gender of the given name after them.
TITLES = {
    "female": ("Mrs", "Ms", "Miss", "Madame", "Frau", "Señora", "Госпожа", "Κυρία"),
    "male": ("Mr", "Monsieur", "Herr", "Señor", "Господин", "Κύριος"),
    "neutral": ("Dr", "Prof", "Professor"),
}
#: Vowels and consonants of made-up names, by the script of the name replaced.
SCRIPTS = {
    "Cyrillic": ("аеиоу", "бвгдзклмнпрст"),
    "Greek": ("αειου", "βγδζκλμνπρτφχ"),
    "Latin": ("aeiou", "bcdfghjklmnprstvz"),
}
#: Endings of made-up given names, by script and gender.
ENDINGS = {
    "Cyrillic": {"female": "а", "male": "", "neutral": "и"},
    "Greek": {"female": "α", "male": "ος", "neutral": "ι"},
    "Latin": {"female": "a", "male": "us", "neutral": "y"},
}
_TITLED = "|".join(t for titles in TITLES.values() for t in titles)
#: A word of a name: not the s of "Smith's", but all of "O'Brien" and "Smith-Jones".
NAME = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-][\p{L}\p{M}]{2,}+)*+"
PERSON = rf"(?<![\p{{L}}\p{{N}}])(?:{_TITLED})\.? {NAME}(?: {NAME})*+"
#: Calling codes have one to three digits, and none begins another.
COUNTRY = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
#: What else counts as personal data; the first kind that matches at a place wins.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "international phone": r"(?<![\p{L}\p{N}+])\+\d(?:[ .()-]{0,2}\d){7,14}(?!\d)",
    "phone": r"(?<![\p{L}\p{N}+])(?:\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "social security": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "address": r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{L}\p{N}]|\.\d)",
    "secret": r"(?<![\p{L}\p{N}])(?=[A-Za-z_-]*\d)(?=[\d_-]*[A-Za-z])[A-Za-z0-9_-]{24,}(?![\p{L}\p{N}])",
    "number": r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){11,17}(?![\p{L}\p{N}])",
}
ANY = "|".join(f"(?:{p})" for p in KINDS.values())
#: Every kind holds a digit or an @, or follows a title; other texts are passed over.
SIGN = rf"[@\p{{N}}]|(?:{_TITLED})\.? \p{{Lu}}"
#: Attempts that keep the dashes of a secret.
SAME_FORM = 2
LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя"}


def _sql(text: str) -> str:
    """``text`` as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _number(seed: str) -> str:
    """A keyed whole number below 2 ** 60 from the SQL string ``seed``."""
    return f"CAST(conv(left(sha2({seed}, 256), 15), 16, 10) AS BIGINT)"


def _word(seed: str, length: str, letters: str = LETTERS["latin"]) -> str:
    """``length`` keyed letters."""
    each = f"substr('{letters}', CAST({_number(f'concat({seed}, i)')} % {len(letters)} AS INT) + 1, 1)"
    return f"array_join(transform(sequence(1, {length}), i -> {each}), '')"


def _permuted(value: str, left: str, right: str, key: str) -> str:
    """Feistel network over two whole numbers below ``left`` and ``right``."""
    mix = "concat({0}, '|', r, '|', {1}, '|', {2}, '|', {3})"
    first = _number(mix.format(key, left, right, "s.b"))
    second = _number(mix.format(key, left, right, "s.a"))
    return f"""aggregate(sequence(1, 8), {value}, (s, r) -> IF(r % 2 = 1,
        struct((s.a + {first} % {left}) % {left} AS a, s.b AS b),
        struct(s.a AS a, (s.b + {second} % {right}) % {right} AS b)))"""


def surrogate(value: str, key: str, free: str = "false") -> str:
    """SQL expression for the replacement of the SQL string ``value``.

    Where the SQL condition ``free`` holds, the dashes of a secret become
    letters: one of few letters and digits has few replacements otherwise.
    """
    seed = f"concat({key}, '|', {value}, '|')"
    # Numbers: permute the digits after a country code and put them in place.
    country = f"regexp_extract({value}, {_sql(rf'^[+](?:{COUNTRY})')}, 0)"
    digits = "regexp_replace(rest, '[^0-9]', '')"
    half = "CAST(length(d) DIV 2 AS INT)"
    parts = f"struct(CAST(left(d, {half}) AS BIGINT) AS a, CAST(substr(d, {half} + 1) AS BIGINT) AS b)"
    left, right = f"CAST(pow(10, {half}) AS BIGINT)", f"CAST(pow(10, length(d) - {half}) AS BIGINT)"
    joined = f"transform(array({_permuted(parts, left, right, key)}), p -> concat(lpad(p.a, {half}, '0'), lpad(p.b, length(d) - {half}, '0')))[0]"
    placed = """array_join(transform(sequence(1, length(rest)), i -> IF(substr(rest, i, 1) rlike '[0-9]',
        substr(n, length(regexp_replace(left(rest, i), '[^0-9]', '')), 1), substr(rest, i, 1))), '')"""
    number = f"""concat({country}, transform(array(substr({value}, length({country}) + 1)), rest ->
        transform(transform(array({digits}), d -> {joined}), n -> {placed})[0])[0])"""
    # Network addresses: permute the four bytes.
    octet = "CAST(split({0}, '[.]')[{1}] AS BIGINT)"
    halves = ", ".join(f"{octet.format(value, i)} * 256 + {octet.format(value, i + 1)} AS {n}" for i, n in ((0, "a"), (2, "b")))
    address = f"""transform(array({_permuted(f'struct({halves})', '65536L', '65536L', key)}),
        p -> concat_ws('.', p.a DIV 256, p.a % 256, p.b DIV 256, p.b % 256))[0]"""
    # Mail addresses: a word in the same script, digits as many as before.
    words = {script: _word(seed, "9", letters) for script, letters in LETTERS.items()}
    local = f"IF({value} rlike '\\\\p{{IsCyrillic}}', {words['cyrillic']}, {words['latin']})"
    host = f"concat({seed}, 'host')"
    tail = f"regexp_extract({value}, '[._-]?[0-9]*(?=@)', 0)"
    tail_digits = f"regexp_replace({tail}, '[0-9]', CAST({_number(seed)} % 10 AS STRING))"
    email = f"concat({local}, {tail_digits}, '@', {_word(host, '6')}, '.example.net')"
    secret = f"""array_join(transform(split({value}, ''), (c, i) -> CASE
        WHEN c rlike '[0-9]' THEN CAST({_number(f'concat({seed}, i)')} % 10 AS STRING)
        WHEN c rlike '[a-f]' THEN substr('abcdef', CAST({_number(f'concat({seed}, i)')} % 6 AS INT) + 1, 1)
        WHEN c rlike '[g-z]' THEN substr('{LETTERS["latin"]}', CAST({_number(f'concat({seed}, i)')} % 26 AS INT) + 1, 1)
        WHEN c rlike '[A-Z]' THEN upper(substr('{LETTERS["latin"]}', CAST({_number(f'concat({seed}, i)')} % 26 AS INT) + 1, 1))
        WHEN {free} THEN substr('{LETTERS["latin"]}', CAST({_number(f'concat({seed}, i)')} % 26 AS INT) + 1, 1)
        ELSE c END), '')"""
    return f"""CASE WHEN {value} LIKE '%@%' THEN {email}
        WHEN {value} rlike '^[0-9]+([.][0-9]+){{3}}$' THEN {address}
        WHEN {value} rlike '^[+0-9(][-0-9 .()]*$' THEN {number}
        ELSE {secret} END"""


def person(value: str, role: str, key: str, attempt: str) -> str:
    """SQL expression for a made-up word in place of the name word ``value``.

    It keeps the script and capitals. The ``role`` is ``family`` or a gender,
    which shows in the ending. Later attempts make longer words, of which
    there are more than any corpus holds.
    """
    seed = f"concat({key}, '|', lower({value}), '|', {role}, '|')"

    def letter(letters: str) -> str:
        return f"substr('{letters}', CAST({_number(f'concat({seed}, i)')} % {len(letters)} AS INT) + 1, 1)"

    cases = []
    for script, (vowels, consonants) in SCRIPTS.items():
        stem = f"""array_join(transform(sequence(1, 7 + 2 * least({attempt}, 10)),
            i -> IF(i % 2 = 0, {letter(vowels)}, {letter(consonants)})), '')"""
        endings = " ".join(f"WHEN '{gender}' THEN '{ending}'" for gender, ending in ENDINGS[script].items())
        is_script = "true" if script == "Latin" else f"{value} rlike {_sql(rf'\p{{Is{script}}}')}"
        cases.append(f"WHEN {is_script} THEN concat({stem}, CASE {role} {endings} ELSE '' END)")
    word = f"CASE {' '.join(cases)} END"
    return f"IF(length({value}) > 1 AND {value} = upper({value}), upper({word}), initcap({word}))"


def _people(text: str) -> str:
    """SQL expression for the name words after titles in ``text``, with their roles.

    Each comes as written and in capitals. The last word of a name is the family's, those before it are given names.
    """
    title = "regexp_extract(p, '^[^ .]+', 0)"
    gender = " ".join(
        f"WHEN {title} IN ({', '.join(map(_sql, titles))}) THEN '{gender}'" for gender, titles in TITLES.items())
    words = "slice(split(p, ' '), 2, size(split(p, ' ')))"
    role = f"IF(i = size(split(p, ' ')) - 2, 'family', CASE {gender} END)"
    return f"""array_distinct(flatten(flatten(transform(regexp_extract_all({text}, {_sql(PERSON)}, 0), p -> transform({words},
        (w, i) -> transform(array(w, upper(w)), word -> struct(word, {role} AS role)))))))"""


def _pattern(people: str) -> str:
    """SQL expression for the pattern that finds all personal data of a text.

    Longer names stand before their beginnings, so "Smith-Jones" is found whole.
    """
    names = f"array_join(reverse(array_sort(array_distinct({people}.word))), '|')"
    return f"""IF(size({people}) > 0, concat({_sql(ANY + r'|(?<![\p{L}\p{N}])(?:')}, {names},
        {_sql(r')(?![\p{L}\p{N}])')}), {_sql(ANY)})"""


def _found(key: str, attempt: str = "0") -> str:
    """SQL expression for the values ``found``, each with its role in a name
    (NULL if it is none), its attempt and the key of that."""
    role = "array_min(transform(filter(people, p -> p.word = v), p -> p.role))"
    return f"""transform(transform(found, v -> struct(v, {role} AS role, {attempt} AS attempt)),
        x -> struct(x.v, x.role, x.attempt, concat({_sql(f'{key}/')}, x.attempt) AS key))"""


def _replaced(found: str) -> str:
    """SQL expression for the replacements of an array made by ``_found``."""
    return f"""transform({found}, x -> IF(x.role IS NULL,
        {surrogate('x.v', 'x.key', f'x.attempt > {SAME_FORM}')}, {person('x.v', 'x.role', 'x.key', 'x.attempt')}))"""


def later_attempts(values: DataFrame, key: str) -> DataFrame | None:
    """``v, attempt`` of the values whose first replacement is taken.

    Takes distinct ``values(v, role)``. With these attempts no two values
    share a replacement, and none is itself a value. None if all can keep
    their first one.
    """
    later = None
    for attempt in count(1):
        tried = values.withColumn("attempt", F.lit(0)) if later is None else (
            values.join(later, "v", "left").withColumn("attempt", F.coalesce("attempt", F.lit(0))))
        tried = tried.withColumn("x", F.array(F.struct(
            "v", "role", "attempt", F.concat(F.lit(f"{key}/"), F.col("attempt").cast("string")).alias("key"))))
        made = tried.select(F.expr(f"{_replaced('x')}[0]").alias("name"), F.struct("attempt", "v").alias("owner"))
        real = values.select(F.col("v").alias("name"), F.struct(F.lit(-1).alias("attempt"), "v").alias("owner"))
        # A name belongs to the real value, or else to the one that had it first.
        lost = settle(
            made.unionByName(real).groupBy("name").agg(F.collect_set("owner").alias("owners"))
            .filter("size(owners) > 1")
            .select(F.explode(F.array_remove("owners", F.array_min("owners"))).alias("owner"))
            .select("owner.v", F.lit(attempt).alias("attempt")).distinct())
        if lost.isEmpty():
            return later
        later = lost if later is None else settle(
            later.unionByName(lost).groupBy("v").agg(F.max("attempt").alias("attempt")))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace mail addresses, phone, card, account and social security
    numbers, network addresses, secrets and names of people in ``docs.text``.

    Returns all columns of ``docs`` plus ``n_replaced``; a column of that name
    is replaced. The same ``key`` gives the same replacements again for the
    same corpus. No two values share a replacement, and no replacement is
    itself a value of the corpus: values for which this fails are replaced
    anew, with another key each time, until it holds.

    A person is recognised by a title before the name, once in a text; from
    then on every mention of the name's words in that text is replaced. A word
    that is both a family and a given name in one text counts as the family's.
    NULL stays NULL; repeated rows get equal texts, and texts of any length are
    searched whole.
    """
    kept = [c for c in docs.columns if c != "n_replaced"]
    # The row's other columns travel as one, so none can clash with those made here.
    others = [F.col(f"`{c}`") for c in kept if c != "text"] or [F.lit(None).alias("none")]
    # Texts without a sign of personal data are not searched.
    searched = docs.select(F.struct(*others).alias("row"), F.col("text"), F.expr(
        f"IF(text rlike {_sql(SIGN)}, {_people('text')}, NULL)").alias("people"))
    # The search is the costly part: its result is stored, the text once, as the gaps between values.
    parts = settle(searched.select("row", "people", F.expr(
        f"IF(people IS NULL, array(), regexp_extract_all(text, {_pattern('people')}, 0))").alias("found"), F.expr(
        f"IF(people IS NULL, array(text), split(text, {_pattern('people')}, -1))").alias("gaps")))
    held = parts.filter("size(found) > 0")
    # Equal values merge before the shuffle, so a value found everywhere is no hot key.
    values = settle(held.select(F.explode(F.expr(_found(key))).alias("x")).select("x.v", "x.role").distinct())
    later = later_attempts(values, key)
    attempt = "0"
    if later is not None:
        # Only texts that hold a value are joined; equal ones share their entries.
        held = held.withColumn("hash", F.xxhash64("gaps", "found"))
        again = (
            held.select("hash", F.explode("found").alias("v")).distinct().join(later, "v").groupBy("hash")
            .agg(F.map_from_entries(F.collect_set(F.struct("v", "attempt"))).alias("attempts")))
        held = held.join(again, "hash", "left")
        attempt = "coalesce(attempts[v], 0)"
    text = F.expr(f"""array_join(transform(
        arrays_zip(gaps, concat({_replaced(_found(key, attempt))}, array(''))), x -> concat(x.gaps, x['1'])), '')""")
    clean = parts.filter("size(found) <= 0 OR found IS NULL").select("row", F.col("gaps")[0].alias("text"), F.lit(0).alias("n"))
    every = held.select("row", text.alias("text"), F.size("found").alias("n")).unionByName(clean)
    return every.select(
        *["text" if c == "text" else F.col(f"row.`{c}`") for c in kept], F.col("n").alias("n_replaced"))


def documents_without_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), key="documents")
