"""Packing of whole documents into as few training sequences as possible.

Documents are placed in the order in which they are read, each into the
fullest open sequence that still has room for it. A task keeps a fixed number
of sequences open. They stand in a bitset keyed by free space, so the best
one is found by a shift and a mask. If a document fits none and no further
sequence may be opened, the fullest one closes.

Only documents longer than a sequence are cut. Each task packs what it reads,
so nothing is shuffled, and a task that runs again gives the same sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.word_bpe import word_encoder

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 1024
#: Ends every document.
END_ID = 1
#: Rows whose tokens a task holds at a time.
BLOCK_ROWS = 1000


class OpenSequences:
    """The open sequences of one task, by free space."""

    def __init__(self, room: int, most: int, first: int) -> None:
        self._room, self._most, self._next = room, most, first
        self._spaces = 0  # bit n is set if a sequence has n tokens free
        self._by_space: dict[int, list[int]] = {}
        self._open = 0

    def _take(self, space: int) -> int:
        sequences = self._by_space[space]
        sequence = sequences.pop()
        if not sequences:
            self._spaces ^= 1 << space
        self._open -= 1
        return sequence

    def place(self, tokens: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``tokens`` tokens (1 to ``room``)."""
        fitting = self._spaces >> tokens
        if fitting:
            space = tokens + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self._open == self._most:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
            space, sequence = self._room, self._next
            self._next += 1
        left = space - tokens
        if left:
            self._by_space.setdefault(left, []).append(sequence)
            self._spaces |= 1 << left
            self._open += 1
        return sequence, self._room - space


def best_fit_pack(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    room: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Pack every document into sequences of at most ``room`` tokens.

    ``tokenizer_file`` is one of those that ``word_bpe`` reads.
    A document is its token ids and a closing 1; strings of special tokens
    are ordinary text. Returns one row per piece: the id, ``piece`` (from 0),
    ``start`` (its document's tokens before it), ``length``, ``sequence_id``,
    ``offset`` (its place there) and ``ids`` (binary, little-endian unsigned
    32-bit). Null and empty texts are the closing 1 alone; repeated rows are
    packed each; an empty table gives no pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    end = np.array([END_ID], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_encoder(tokenizer)
        sequences = OpenSequences(room, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in (b.slice(i, BLOCK_ROWS) for b in batches for i in range(0, b.num_rows, BLOCK_ROWS)):
            places, ids = [], []
            for row, tokens in enumerate(coder.encode([t or "" for t in batch["text"].to_pylist()])):
                tokens += end
                for piece, start in enumerate(range(0, len(tokens) // 4, room)):
                    ids.append(tokens[4 * start:4 * (start + room)])
                    places.append((row, piece, start, len(ids[-1]) // 4, *sequences.place(len(ids[-1]) // 4)))
            row, piece, start, length, sequence, offset = np.array(places, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array(sequence), pa.array(offset), pa.array(ids, pa.binary())],
                ["id", "piece", "start", "length", "sequence_id", "offset", "ids"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    return own.mapInArrow(
        pack, f"id {kind}, piece int, start long, length long, sequence_id long, offset long, ids binary"
    ).withColumnRenamed("id", id_col)


def best_fit_pieces_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4,096 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = best_fit_pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
