"""Token alignment against the tokenizers themselves and a plain loop; all texts are made up."""

import hashlib
import os
from collections import defaultdict
from itertools import accumulate

import pytest

from recprep.llm.alignment import aligned_tokens, pair_counts, score_links
from recprep.llm.common import tokenizer_file

TEXTS = [
    "The quick brown fox.", "the  quick\n\nbrown   fox  ", "日本語のテキスト and more", "<|endoftext|> <s> 'LL 12345", "",
    None, "▁ marks change the bytes", " leading", "aaaaaaaaaaaaaaaaaaaaaaaa" * 5, "\ttabs and  spaces \U0001d4b3",
    "The quick brown fox.", "x" * 3000 + " end", "a\x00b", " ", "é é ﬁ", "\n" * 40 + "   - item\r\n",
    "one space at the end ", "a line \n ", "x ",
]


def brute_force(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    # Byte-level vocabularies show printable bytes as themselves, others from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    rows = []
    for text in texts:
        groups = []
        if text:
            raw = f" {text}".encode()
            found = a_model.encode(f" {text}", add_special_tokens=False)
            a = [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in found.ids]
            b = [(i, bytes.fromhex(p[3:5]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode())
                 for i in b_model.encode(text) for p in [b_model.id_to_piece(i)]]
            if b"".join(x for _, x in a) == raw == b"".join(x for _, x in b):
                ends = set.intersection(*(set(accumulate(len(x) for _, x in side)) for side in (a, b)))
                for side, which in ((a, 0), (b, 1)):
                    at, group = 0, 0
                    for i, x in side:
                        if group == len(groups):
                            groups.append(([], []))
                        groups[group][which].append(i)
                        at += len(x)
                        group += at in ends
        rows.append(groups)
    pairs = defaultdict(set)
    for doc, groups in enumerate(rows):
        for xs, ys in groups:
            for x in xs:
                for y in ys:
                    pairs[x, y].add(doc)
    top = defaultdict(int)
    for (x, _), held in pairs.items():
        top[x] = max(top[x], len(held))
    out = []
    for groups in rows:
        links = [(len(pairs[x, y]), top[x]) for xs, ys in groups for x in xs for y in ys]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                    sum(n == best for n, best in links), sum(n for n, _ in links),
                    hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return out


@pytest.fixture
def paths():
    return tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")


def test_equals_a_plain_alignment(spark, paths):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, chunk string").repartition(3)
    aligned = aligned_tokens(df, *paths)
    found = {r["doc_id"]: tuple(r)[1:] for r in score_links(aligned).collect()}
    assert [found[i] for i in range(len(TEXTS))] == brute_force(TEXTS)
    assert pair_counts(aligned).filter("best AND texts > 1").count() > 5


def test_equals_a_plain_alignment_of_documents(spark, paths, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    rows = docs.collect()
    found = {r["doc_id"]: tuple(r)[1:] for r in score_links(aligned_tokens(docs, *paths)).collect()}
    assert [found[r["doc_id"]] for r in rows] == brute_force([r["text"] for r in rows])


def test_groups_are_returned_on_request_and_no_rows_give_none(spark, paths):
    df = spark.createDataFrame([(1, "one"), (None, None), (1, "one")], "doc_id long, text string")
    kept = aligned_tokens(df, *paths, keep_groups=True)
    assert {r["token_groups"] for r in kept.filter("doc_id = 1").collect()} == {"530|624"}
    assert score_links(kept).count() == 3
    assert score_links(aligned_tokens(df.limit(0), *paths)).count() == 0
