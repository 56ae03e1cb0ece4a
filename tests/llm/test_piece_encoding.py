import os
import random

import pytest
import sentencepiece

from ledgerline.llm import piece_encoding
from ledgerline.llm.piece_encoding import PieceEncoder, decode_ids, encode_and_decode, encode_texts, model_path

# Invented texts with odd spacing, scripts, control characters and long unbroken runs.
TEXTS = [
    "", " ", "  a  b ", "the cat sat on the mat", "▁▁ x▁y", "tab\there\nand\r\nthere", "ﬁne　wide é é 門门 🙂👩‍👩‍👧 \x00\x01",
    "a" * 5000, " " * 3000, "ab" * 700 + "the" * 400, "    def f(x):\n        return  x", "aGVsbG8gd29ybGQ" * 60, "你好世界" * 100, "\n\n\n", "1234567890" * 40,
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=model_path())


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder.load(model_path(os.environ["TOKENIZER_DIR"]))


def test_ids_and_texts_equal_the_library(library, encoder):
    rng = random.Random(5)
    alphabet = ["a", "e", "th", "the", " ", "  ", "ing", "é", "\n", "ß", "x", "Q", "0", "▁", "門", "؀", "."]
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(600)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        expected = library.encode(text, add_eos=True)
        assert ids == expected, text[:80]
        assert encoder.decode(ids) == library.decode(expected)


def test_columns_keep_nulls_and_other_columns(spark, library, encoder):
    rows = [(1, None, "x"), (2, "", "y"), (3, "one two", "z"), (3, "one two", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = df.withColumn("encoded", encode_texts(encoder, df.text))
    out = out.withColumn("decoded", decode_ids(encoder, out.encoded)).orderBy("doc_id").collect()
    assert [r.encoded for r in out] == [library.encode(t or "", add_eos=True) for _, t, _ in rows]
    assert [r.decoded for r in out] == ["", "", "one two", "one two"]
    both = df.select("doc_id", encode_and_decode(encoder, df.text).alias("both")).select("doc_id", "both.*").orderBy("doc_id")
    assert [(r.ids, r.decoded) for r in both.collect()] == [(r.encoded, r.decoded) for r in out]
    assert df.limit(0).select(encode_texts(encoder, df.text)).collect() == []


def test_long_documents_are_decoded_in_bounded_slices(spark, library, encoder, monkeypatch):
    monkeypatch.setattr(piece_encoding, "DECODED_IDS", 50)
    texts = ["word " * n for n in (0, 3, 400, 7, 49, 1, 0, 90)] + [None]
    ids = [library.encode(t or "", add_eos=True) for t in texts]
    df = spark.createDataFrame([(i, own) for i, own in enumerate([*ids, None])], "doc_id long, ids array<int>").coalesce(1)
    found = [r.text for r in df.select("doc_id", decode_ids(encoder, df.ids).alias("text")).orderBy("doc_id").collect()]
    assert found == [library.decode(i) for i in ids] + [""]
