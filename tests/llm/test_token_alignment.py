"""Alignments piece by piece against whole texts and plain Python; all texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from martsmith.llm import token_alignment
from tests.conftest import data_dir

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "The cat sat on the mat.", "The  cat\n\n sat on the mat", "naïve Ёлка 😀😀 ͸ \U0010ffff x", " leading", "trailing ", "  ", " ",
    "<|endoftext|> </s> <0x41> <unk>", "a▁b", None, "", "don't 1234567 x=y;\t\r\n\x00z", "中文字符 日本語 한국어", "é ﬁ Ⅷ", "x" * 500,
    "The cat sat on the mat.", "　wide   spaces \x1c \x85 end", "👩‍👩‍👧 family",
]


def by_whole_text(texts: list[str | None]) -> list[tuple]:
    a = tokenizers.Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    byte_of = token_alignment.byte_of_character()
    found, holders = [], Counter()
    for text in texts:
        a_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids
        b_ids = b.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or b"".join(a_bytes) != b"".join(b_bytes) or b"".join(a_bytes) != (" " + text).encode():
            found.append(([], [], []))
            continue
        groups, x, y = [([], [])], 0, 0
        left, right = list(zip(a_ids, map(len, a_bytes))), list(zip(b_ids, map(len, b_bytes)))
        while left or right:
            if x <= y and left:
                i, size = left.pop(0)
                groups[-1][0].append(i)
                x += size
            else:
                i, size = right.pop(0)
                groups[-1][1].append(i)
                y += size
            if x == y and (left or right):
                groups.append(([], []))
        found.append((a_ids, b_ids, groups))
        holders.update({(i, j) for p, q in groups for i in p for j in q})
    most = defaultdict(int)
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    rows = []
    for number, (a_ids, b_ids, groups) in enumerate(found):
        links = [(i, j) for p, q in groups for i in p for j in q]
        spelled = ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in groups)
        rows.append((number, len(a_ids), len(b_ids), len(groups), len(links), sum(holders[k] == most[k[0]] for k in links),
                     sum(holders[k] for k in links), hashlib.sha256(spelled.encode()).hexdigest() if groups else ""))
    return rows


def scored(docs) -> list[tuple]:
    aligned = token_alignment.align_tokens(docs, *PATHS)
    return sorted(
        (r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
        for r in token_alignment.score_alignments(aligned).collect()
    )


def test_texts_of_all_kinds(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "KNOWN_PIECES", 6)
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    assert scored(docs) == by_whole_text(TEXTS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("text").collect()
    docs = spark.createDataFrame([(i, row.text) for i, row in enumerate(rows)], "doc_id long, text string")
    assert scored(docs) == by_whole_text([row.text for row in rows])


def test_groups_as_text_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "The cat")], "doc_id long, text string")
    (row,) = token_alignment.align_tokens(docs, *PATHS, keep_groups=True).collect()
    assert hashlib.sha256(row.groups.encode()).hexdigest() == row.groups_sha256 and row.groups.count("|") == row.n_groups
    assert scored(docs.limit(0)) == []


def test_tokens_end_where_their_bytes_end():
    # The second and third token share a character of two bytes.
    vocabulary = token_alignment.Vocabulary([b" a", b"\xd0", b"\x96", b"bcd"])
    tokens = token_alignment.Tokens(vocabulary, [[0, 1, 2], [], [3, 0]])
    assert tokens.ends().tolist() == [2, 3, 4, 7, 9]
    assert tokens.bytes_of_pieces().tolist() == [4, 0, 5]
