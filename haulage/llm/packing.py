"""Packing of tokenized documents into training sequences of balanced cost.

The time a model spends on a piece of ``n`` tokens grows with ``n`` (the
dense layers) and with its square (attention inside the document). Pieces
are placed from the longest to the shortest, each into the sequence with
the lowest cost so far that has room left. A piece longer than that room is
cut and goes on in the next cheapest sequence, so sequences come out full.

Each task packs the documents it reads. Only its last few tokens can't fill
a sequence; they are cut into sequences whose lengths are powers of two,
which need no padding.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.byte_bpe import SPLIT_PATTERN, build_model, encoder, read_vocabulary

SEQUENCE_TOKENS = 1024
#: Tokens at which attention costs as much as the dense layers of a model 1,024 wide.
EVEN_TOKENS = 6 * 1024
#: Ends every document.
END_ID = 0
#: Rows whose tokens a task holds at a time.
BLOCK_ROWS = 1000

Piece = tuple[int, int, int]  # document, start, length
Place = tuple[int, int, int, int, int]  # document, start, length, sequence, offset


def cost(tokens: int) -> float:
    return tokens + tokens * tokens / EVEN_TOKENS


def balance(pieces: list[Piece], room: int, first_sequence: int) -> tuple[list[Place], list[Piece]]:
    """Fill as many whole sequences of ``room`` tokens as ``pieces`` allow.

    Returns the places, and the pieces that are left (fewer than ``room`` tokens).
    """
    total = sum(n for _, _, n in pieces)
    open_sequences = [(0.0, first_sequence + i, 0) for i in range(total // room)]
    places, left = [], []
    for document, start, n in sorted(pieces, key=lambda p: (-p[2], p)):
        while n and open_sequences:
            spent, sequence, used = open_sequences[0]
            part = min(n, room - used)
            places.append((document, start, part, sequence, used))
            start, n, used = start + part, n - part, used + part
            if used < room:
                heapq.heapreplace(open_sequences, (spent + cost(part), sequence, used))
            else:
                heapq.heappop(open_sequences)
        if n:
            left.append((document, start, n))
    return places, left


def split_by_powers(pieces: list[Piece], first_sequence: int) -> list[Place]:
    """Lay ``pieces`` end to end in sequences whose lengths are powers of two."""
    total = sum(n for _, _, n in pieces)
    sizes = [1 << b for b in reversed(range(total.bit_length())) if total >> b & 1]
    places, sequence, used = [], 0, 0
    for document, start, n in pieces:
        while n:
            part = min(n, sizes[sequence] - used)
            places.append((document, start, part, first_sequence + sequence, used))
            start, n, used = start + part, n - part, used + part
            if used == sizes[sequence]:
                sequence, used = sequence + 1, 0
    return places


@lru_cache(maxsize=1)
def encoding(tokens: tuple[bytes, ...]) -> tiktoken.Encoding:
    """The worker's tokenizer, kept between tasks."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, coder: tiktoken.Encoding) -> bytes:
    """The token ids of a whole text as little-endian unsigned 32-bit integers."""
    try:
        return coder.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()
    except ValueError:  # its splitter gives up on about a million white-space characters in a row
        tokens = [coder.decode_single_token_bytes(i) for i in range(coder.n_vocab)]
        return encoder(build_model(tokens)).encode([text])[0]


def pack_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", room: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack every document into sequences of ``room`` tokens.

    A document is its token ids and a closing 0. Returns one row per piece:
    the id, ``start`` (its document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place there) and
    ``ids`` (binary, little-endian unsigned 32-bit). Null and empty texts
    are the closing 0 alone; repeated rows are packed each; an empty table
    gives no pieces.
    """
    vocabulary_bytes = tuple(read_vocabulary(vocabulary))
    end = np.array([END_ID], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(vocabulary_bytes)
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple[object, bytes, int, int]] = []  # id, tokens, start, length

        def rows(places: list[Place], known: list[tuple[object, bytes]]) -> pa.RecordBatch:
            document, start, length, sequences, offset = np.array(places, np.int64).reshape(-1, 5).T
            return pa.RecordBatch.from_arrays(
                [pa.array([known[d][0] for d in document], id_type), pa.array(start), pa.array(length),
                 pa.array([len(known[d][1]) // 4 for d in document], pa.int64()), pa.array(sequences), pa.array(offset),
                 pa.array([known[d][1][4 * s:4 * (s + n)] for d, s, n in zip(document, start, length, strict=True)], pa.binary())],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        id_type = pa.int64()
        for batch in (b.slice(i, BLOCK_ROWS) for b in batches for i in range(0, b.num_rows, BLOCK_ROWS)):
            id_type = batch["id"].type
            known = [(i, ids) for i, ids, _, _ in waiting]
            pieces = [(d, start, n) for d, (_, _, start, n) in enumerate(waiting)]
            places: list[Place] = []
            for i, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                known.append((i, token_ids(text.as_py() or "", coder) + end))
                tokens = len(known[-1][1]) // 4
                whole = tokens // room
                places += [(len(known) - 1, room * k, room, sequence + k, 0) for k in range(whole)]
                sequence += whole
                if tokens % room:
                    pieces.append((len(known) - 1, room * whole, tokens % room))
            placed, left = balance(pieces, room, sequence)
            sequence += sum(n for _, _, n, _, _ in placed) // room
            waiting = [(*known[d], start, n) for d, start, n in left]
            yield rows(places + placed, known)
        yield rows(split_by_powers([(d, s, n) for d, (_, _, s, n) in enumerate(waiting)], sequence), [(i, t) for i, t, _, _ in waiting])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    return own.mapInArrow(
        pack, f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    ).withColumnRenamed("id", id_col)


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Pack with the 50k vocabulary in the folder named by TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_pieces_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = packed_sequences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
