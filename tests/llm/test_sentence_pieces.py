"""SentencePiece encoding against the library itself."""

import os
import random

import pytest

from marquee.llm.sentence_pieces import MODEL, Coder, encode_pieces

ODD = ["", " ", "  two  spaces ", "▁▁ x", "\n\n\ta\r\n b", "日本語とไทย", "😀 é é", "<s> </s> <unk> <0x0A>", "\x00a\x00", "a" * 5000, " " * 3000, "    def f(x):\n"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


@pytest.fixture(scope="module")
def coder(path):
    with open(path, "rb") as f:
        return Coder(f.read())


def test_agenda_gives_the_ids_of_the_library(coder):
    draw = random.Random(11)
    made = ["".join(draw.choice("the information  \n▁éя日<>|/0x1,.") for _ in range(draw.randint(0, 80))) for _ in range(3000)]
    for text in ODD + made:
        assert coder.encode(text) == coder.library.encode(text), text


def test_remembered_segments_may_be_forgotten(coder, monkeypatch):
    monkeypatch.setattr("marquee.llm.sentence_pieces.REMEMBERED", 3)
    text = "one two three four five one two three"
    assert coder.encode(text) == coder.library.encode(text)


def test_rows_in_rows_out(spark, path, coder):
    rows = [(i, text) for i, text in enumerate(ODD)] + [(None, "a b"), (3, None), (3, None)]
    found = encode_pieces(spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS ids"), path).collect()
    assert len(found) == len(rows)
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in found) == sorted(
        (str(i), coder.library.encode(t or ""), coder.library.decode(coder.library.encode(t or ""))) for i, t in rows)
    assert all(r.agrees for r in found)


def test_no_documents(spark, path):
    assert encode_pieces(spark.createDataFrame([], "doc_id bigint, text string"), path).count() == 0
