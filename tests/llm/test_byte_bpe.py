import os
import random

import duckdb
import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from haulage.llm import byte_bpe
from haulage.llm.byte_bpe import SPLIT_PATTERN, Encoder, build_model, decode_documents, encode_documents, read_vocabulary

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", " ", "  ", "a  b", "a \n b", "\n\n a", "a ", "\0", "x\0 y", "it's I'll  we've", "é 12² Ⅷ", "\x1c a \x1d",
       "日本語 テキスト", "🙂 🙂🙂", "<|endoftext|> a", "a b  c", "zz" * 30_000, " " * 5000, "　x 　"]


@pytest.fixture(scope="module")
def texts(data_root):
    rows = duckdb.sql(f"SELECT text FROM '{data_root}/sf0.01/documents.parquet' WHERE text IS NOT NULL").fetchall()
    rng = random.Random(3)
    letters = "ab c\n\té1٣'s,.!?  日\U0001f642<|"
    return ODD + [r[0] for r in rows] + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)]


def ids(coded):
    return [np.frombuffer(c, "<u4").tolist() for c in coded]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_same_ids_as_tiktoken(texts, name):
    tokens = read_vocabulary(f"{FOLDER}/{name}")
    other = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for text, got in zip(texts, ids(Encoder(build_model(tokens)).encode(texts)), strict=True):
        assert got == other.encode_ordinary(text), text[:80]


def test_same_ids_as_the_tokenizer_file(texts, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 1000)
    other = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    other.encode_special_tokens = True
    model = build_model(read_vocabulary(f"{FOLDER}/byte_bpe_50k.json"))
    assert ids(Encoder(model).encode(texts)) == [e.ids for e in other.encode_batch(texts, add_special_tokens=False)]


def test_round_trip(documents):
    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    rows = [*enumerate(ODD), (None, "b"), (1, " "), (99, None)]
    back = decode_documents(encode_documents(documents(rows), path), path)
    assert sorted((r.doc_id or -1, bytes(r.decoded)) for r in back.collect()) == sorted((i or -1, (t or "").encode()) for i, t in rows)
    assert encode_documents(documents([]), path).count() == 0
