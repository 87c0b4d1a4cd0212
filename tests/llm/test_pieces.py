"""SentencePiece ids against the library, on texts made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from linkwatch.llm import pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=PATH)
with open(PATH, "rb") as f:
    ENCODER = pieces.Pieces(f.read())
TEXTS = ["", None, " ", "a ", "  a   b    ", "a\n\n b\t", "▁a▁▁b", "<s> </s> <unk> <0x41>", "é é ß 中文字符 ①２ 😀", "\x00", "aaaaaaaaa" * 40,
         " " * 77, "internationalization of characters " * 500, "x" * 100_000, "中" * 5_000]


def alone(text: str) -> list[int]:
    """Ids from the agendas only, with the whole text as one part."""
    part = pieces.SPACE + text.replace(" ", pieces.SPACE)
    heap = ENCODER.merge_long(part)
    assert len(part) > 2_000 or ENCODER.merge([part]) == [heap]
    return np.frombuffer(heap, np.int32).tolist()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" ▁\nabcdeinorst"), st.characters(exclude_categories=["Cs"]))), min_size=1, max_size=5))
def test_agenda_alone_gives_the_ids_of_the_library(texts):
    for text in filter(None, texts):
        assert alone(text) == LIBRARY.encode(text)
    ids, begins = ENCODER.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(begins[:-1], begins[1:])] == LIBRARY.encode(texts)


def test_whole_texts_encode_and_decode_like_the_library(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)]
    encoded = pieces.encode(spark.createDataFrame(rows, "doc_id long, text string, ids string"), PATH)
    found = {r["doc_id"]: r for r in pieces.decode(encoded, PATH).collect()}
    for i, text in enumerate(TEXTS):
        ids = LIBRARY.encode(text or "")
        assert (found[i]["text"], found[i]["ids"], found[i]["decoded"]) == (text, ids, LIBRARY.decode(ids))
        assert alone(text) == ids if text else ids == []


def test_decoding_bytes_that_are_no_text():
    broken = [LIBRARY.piece_to_id("<0xE2>"), LIBRARY.piece_to_id("<0x82>"), 0, 1, *LIBRARY.encode("a b")]
    assert ENCODER.decode(broken) == LIBRARY.decode(broken)


def test_empty_table_and_null_ids(spark):
    assert pieces.encode(spark.createDataFrame([], "text string"), PATH).collect() == []
    assert [r["decoded"] for r in pieces.decode(spark.createDataFrame([(None,), ([],)], "ids array<int>"), PATH).collect()] == ["", ""]


def test_models_of_another_kind_are_refused(monkeypatch):
    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, "normalize", lambda self, text: text.strip())
    with pytest.raises(ValueError):
        pieces.Pieces(LIBRARY.serialized_model_proto())
