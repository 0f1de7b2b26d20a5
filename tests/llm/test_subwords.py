"""Subword ids against the sentencepiece library. All texts are made up for the tests."""

import os

import numpy as np
import pytest
import sentencepiece

from roomsense.llm import subwords

ALPHABET = list(" \n\t.,;:!?ab ea'éß日本\U0001F600▁_²-0129\r\x00 　éthein") + ["<s>", "<0x0A>", "the", " and", "  "]


@pytest.fixture(scope="module")
def model():
    return subwords.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_and_texts_equal_the_library(spark, model):
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(ALPHABET, rng.integers(60))) for _ in range(3000)]
    texts += [None, "", " ", "\n", "a" * 20_000, "lorem ipsum " * 20_000, "same", "same"]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = subwords.encode_texts(documents, model)
    assert encoded.columns == ["doc_id", "text", "ids"]
    rows = subwords.decode_ids(encoded, model).collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == library.decode(row["ids"])
    assert subwords.library_differences(documents, model).count() == 0
    assert subwords.encode_texts(documents.limit(0), model).count() == 0


def test_any_ids_decode_like_the_library(model):
    rng = np.random.default_rng(4)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for ids in rng.integers(3, library.get_piece_size(), (300, 8)).tolist():
        assert subwords.vocabulary(model).decode(ids).decode(errors="replace") == library.decode(ids)


def test_other_vocabularies_are_refused(tmp_path, model):
    broken = tmp_path / "other.model"
    broken.write_bytes(model[:1000])
    with pytest.raises(Exception):
        subwords.read_model(str(broken))
