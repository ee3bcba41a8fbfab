"""SentencePiece ids and texts against the library, on made-up texts."""

import hashlib
import os
import random

import pytest

from keyline.llm import pieces

BIG = 2**60 + 1
TEXTS = [None, "", " ", "  ", "a ", "  a  b\n c ▁ é ▁▁", "\0a\0 \0", "x" * 30_000, "word " * 3000, " " * 5000, "中文字 😀 <s></s><unk> <0x0A>\r\n\t", "▁", "word word"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder(model):
    with open(model, "rb") as f:
        return pieces.PieceEncoder(f.read())


def test_random_texts_have_the_ids_of_the_library(encoder):
    r = random.Random(2)
    texts = TEXTS + ["".join(r.choice("  \n\tabethe▁é中\0<s>/") for _ in range(r.randint(0, 60))) for _ in range(3000)]
    assert [x.tolist() for x in encoder.encode(texts)] == [encoder.library.encode(t or "") for t in texts]


def test_words_merge_alike_alone_and_side_by_side(encoder):
    r = random.Random(3)
    words = ["▁" * r.randint(1, 9) + "".join(r.choice("thereinaion é中") for _ in range(r.randint(0, 40))) for _ in range(2000)]
    ids, size = encoder.merge_all(words)
    alone = [encoder.merge(w) for w in words]
    assert size.tolist() == list(map(len, alone)) and ids.tolist() == [i for x in alone for i in x]


def test_another_result_than_the_library_s_is_an_error(model, encoder):
    with open(model, "rb") as f:
        other = pieces.PieceEncoder(f.read())
    other.id_of = other.id_of[::-1]
    with pytest.raises(ValueError, match="the library gives other ids"):
        list(other.encode(["some words"]))


def test_round_trip_of_every_row(spark, model, encoder, monkeypatch):
    rows = [*enumerate(TEXTS), (None, "word word"), (BIG, "word word"), (1, "")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, ids long").repartition(3)
    want = []
    for i, t in rows:
        ids = encoder.library.encode(t or "", add_eos=True)
        texts = " ".join(map(str, ids)), encoder.library.decode(ids)
        want.append((i, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in texts)))
    assert sorted(map(tuple, pieces.round_trip(docs, model).collect()), key=str) == sorted(want, key=str)
    assert sorted(((r["doc_id"], len(r["ids"])) for r in pieces.encode_documents(docs, model).collect()), key=str) == sorted(((i, n) for i, n, *_ in want), key=str)
    assert not pieces.round_trip(docs.limit(0), model).collect()
