"""Byte-level BPE encoding and decoding with a sentencepiece model built from the vocabulary.

Each token becomes a piece that spells its bytes as the characters U+0000
to U+00FF, scored by its negative rank, so the model merges in rank order;
normalisation is the identity. Texts are cut into pre-tokens by the
vocabulary's split pattern and each is encoded separately. Decoding looks
up every token's bytes.

Token ids travel as binary columns of little-endian unsigned 32-bit
integers. The model is built once and sent to the tasks, so executors need
no vocabulary file.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

#: How this family of vocabularies splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded chunks kept per Python worker.
REMEMBERED = 250_000


def read_vocabulary(path: str) -> list[bytes]:
    """The bytes of each token by id, from a ``.tiktoken`` rank file or a ``.json`` tokenizer file."""
    with open(path, "rb") as file:
        if path.endswith(".json"):
            model = json.load(file)
            special = {t["id"] for t in model["added_tokens"]}
            spelled = bytes_of_characters()
            ranks = {bytes(spelled[c] for c in t): i for t, i in model["model"]["vocab"].items() if i not in special}
        else:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file)}
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError(f"the ids in {path} are not 0 to {len(tokens) - 1}")
    return tokens


def bytes_of_characters() -> dict[str, int]:
    """Tokenizer files spell visible bytes as themselves and the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece ids are the token ids."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_spell(token), score=-rank)
    model.pieces.add(piece="<unknown>", type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def _spell(token: bytes) -> str:
    return token.decode("latin-1").replace("\0", "Ā")


class Encoder:
    """Encodes texts; remembers the ids of chunks that recur.

    A text is cut before every space that a visible character follows,
    where no pre-token can span, so chunks can be encoded on their own.
    """

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(SPLIT_PATTERN)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text."""
        out = []
        for i in range(0, len(texts), 500):
            chunks = [self._chunks(t or "") for t in texts[i:i + 500]]
            self._learn(set().union(*chunks))
            out += [b"".join(map(self._known.__getitem__, c)) for c in chunks]
        return out

    @staticmethod
    def _chunks(text: str) -> list[str]:
        first, *rest = re.split(r" (?=\S)", text)
        # Most chunks follow a space; the few that start a text are marked instead.
        return ["\0" + first, *rest] if first else rest

    def _learn(self, chunks: set[str]) -> None:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = [c for c in chunks if c not in self._known]
        parts = [self._split.findall(c[1:] if c[0] == "\0" else " " + c) for c in new]
        distinct = list(set().union(*parts))
        ids = self._model.encode([_spell(p.encode()) for p in distinct], num_threads=1)
        coded = {p: np.array(i, "<u4").tobytes() for p, i in zip(distinct, ids, strict=True)}
        self._known.update((c, b"".join(map(coded.__getitem__, p))) for c, p in zip(new, parts, strict=True))


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """The worker's encoder, kept between tasks."""
    return Encoder(model)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts with the vocabulary file at ``vocabulary``.

    Returns the id and ``ids`` (binary) for every row. Null and empty texts
    have no ids; repeated rows and null ids are kept as they are. Strings of
    special tokens are ordinary text.
    """
    model = build_model(read_vocabulary(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder(model).encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(ids, pa.binary())], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids binary").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the bytes that the token ids in ``ids`` stand for (null: none)."""
    tokens = read_vocabulary(vocabulary)
    out = encoded.select("*", F.lit(b"").alias("decoded")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch["ids"].to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(decode, out)


def token_digests_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes for every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
