import os
import random
import time

import pytest

from reeltally.llm.piece_tokens import Encoder, PieceModel, decode, decode_documents, encode_documents

sentencepiece = pytest.importorskip("sentencepiece")
ODD = [
    "", " ", "  a  b ", "\n\na\tb\r\n", "▁x▁", "a\x00b", "<0x41></s><unk>", "\u200b\ufeff\xa0\u3000x", "😀🏽 नि",
    "a" * 50, " " * 90 + "x" + " " * 37, "1234567890" * 5, "====----****", "ﬁ Ａ é",
]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(spark, path):
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), PieceModel.load(path)
    rng = random.Random(2)
    parts = [*"aetionshr  \n▁.é漢字👍=-_/<>0123", "the", "ing", "tion", "  ", "===="]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 200))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, None])], "doc_id long, text string, ids int")
    for row in decode_documents(encode_documents(docs, model), model).collect():
        expected = library.encode((texts + [""])[row.doc_id])
        assert row.ids == expected and row.decoded == library.decode(expected)
    assert encode_documents(docs.limit(0), model).count() == 0


def test_decoding_does_not_run_beside_encoding(spark, path):
    model = PieceModel.load(path)
    docs = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
    plan = decode_documents(encode_documents(docs, model), model)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


# Made up: a million characters without a space.
UNBROKEN = {
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "digits": "0123456789",
    "letters": "abcdefghijklmnopqrstuvwxyz", "Chinese": "".join(map(chr, range(0x4E00, 0x9FA5))), "one letter": "a",
}


@pytest.mark.parametrize("kind", UNBROKEN)
def test_long_texts_without_spaces_take_seconds(path, kind):
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=path), Encoder(PieceModel.load(path))
    text = "".join(random.Random(3).choices(UNBROKEN[kind], k=1_000_000))
    start = time.process_time()
    ids = encoder.encode([text])[0].tolist()
    assert time.process_time() - start < 60
    assert ids == library.encode(text)


def test_any_ids_decode_like_the_library(path):
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), PieceModel.load(path)
    rng = random.Random(4)
    for _ in range(500):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(259, 32_000)]) for _ in range(rng.randint(0, 12))]
        assert decode(model, ids) == library.decode(ids), ids


def test_forgetting_words_changes_nothing(path, monkeypatch):
    model = PieceModel.load(path)
    encoder = Encoder(model)
    before = encoder.encode(ODD)[0].tolist()
    monkeypatch.setattr("reeltally.llm.piece_tokens._WORDS_KEPT", 0)
    assert encoder.encode(ODD)[0].tolist() == before
