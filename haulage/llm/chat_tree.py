"""Chat training data as prefix trees.

Conversations that share their first turns are branches of one tree. They
are sorted by their turns, which lists every tree depth-first, and each
conversation emits only the turns that the one before it doesn't have.
Position ids go on from the shared turns, and attention intervals say where
these lie, so a model sees each branch as if it stood alone.

A block is what a model reads at once, at most ``BLOCK_TOKENS`` tokens
unless one conversation is longer. Attention can't reach into other blocks,
so a tree that spans several starts each with the turns it needs there. Blocks are
cut wherever tasks end, so a first turn that most conversations share is
spread over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.llm.byte_bpe import build_model, encoder, read_vocabulary

BLOCK_TOKENS = 32_768
START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
TRAINED_ROLE = "assistant"
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END), re.DOTALL)
_SPAN = "array<struct<start: long, stop: long>>"


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where there are some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before a turn's text, the text, and what follows."""
    return START + escape(role).replace("\n", LINE) + "\n", escape(text), END


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    return [(unescape(role.replace(LINE, "\n")), unescape(text)) for role, text in _TURN.findall(formatted)]


def grow_trees(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Format conversations and merge their shared first turns.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role``
    and ``text``. Turns with the same number are ordered by role and text,
    null numbers come first; null roles and texts count as empty; repeated
    rows are turns of their own; rows with a null ``conv_id`` form one
    conversation. Returns one row per conversation: ``conv_id``,
    ``block_id``, ``start`` (place of its own tokens in the block),
    ``position`` (position id of the first), ``attends`` (places of the
    shared tokens before them), ``loss`` (places that are trained) and
    ``ids`` (binary, little-endian unsigned 32-bit).
    """
    model = build_model(read_vocabulary(vocabulary))
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    key = F.array_join(F.transform("turns", lambda t: F.substring(F.md5(F.concat(t["role"], F.lit("\n"), t["text"])), 1, 16)), "")
    rows = (
        conversations.select("conv_id", F.struct("turn", *said).alias("said")).groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("said")).alias("turns")).select("conv_id", "turns", key.alias("key"))
        .repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").select("conv_id", "turns")
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, used = TaskContext.get().partitionId() << 40, 0
        path: list[tuple[tuple[str, str], int, int]] = []  # turn, start, stop of the latest conversation
        for batch in batches:
            turns = [[(t["role"], t["text"]) for t in c] for c in batch["turns"].to_pylist()]
            distinct = list({t for c in turns for t in c})
            coded = iter(encoder(model).encode([part for t in distinct for part in format_turn(*t)]))
            tokens = dict(zip(distinct, zip(coded, coded, coded, strict=True), strict=True))
            out = []
            for conversation in turns:
                shared = 0
                while shared < min(len(path), len(conversation)) and path[shared][0] == conversation[shared]:
                    shared += 1
                if used and used + sum(len(b"".join(tokens[t])) // 4 for t in conversation[shared:]) > BLOCK_TOKENS:
                    block, used, shared = block + 1, 0, 0
                del path[shared:]
                attends, loss, ids, start = _joined([(a, b) for _, a, b in path]), [], [], used
                for turn in conversation[shared:]:
                    before, text, after = tokens[turn]
                    a = used + len(before) // 4
                    b = a + len(text) // 4
                    if turn[0] == TRAINED_ROLE and b > a:
                        loss.append({"start": a, "stop": b})
                    path.append((turn, used, b + len(after) // 4))
                    used = path[-1][2]
                    ids += [before, text, after]
                out.append((block, start, sum(s["stop"] - s["start"] for s in attends), attends, loss, b"".join(ids)))
            spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            kinds = [pa.int64(), pa.int64(), pa.int64(), spans, spans, pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], ["conv_id", "block_id", "start", "position", "attends", "loss", "ids"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(merge, f"conv_id {kind}, block_id long, start long, position long, attends {_SPAN}, loss {_SPAN}, ids binary")


def _joined(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, stop in spans:
        if out and out[-1]["stop"] == start:
            out[-1]["stop"] = stop
        else:
            out.append({"start": start, "stop": stop})
    return out


def read_conversations(trees: DataFrame, vocabulary: str) -> DataFrame:
    """Read every conversation back from its tree.

    Returns ``conv_id``, ``formatted`` (all its turns as the model sees
    them), ``turns`` (role and text) and ``trained`` (the texts under the
    loss mask, in order).
    """
    tokens = read_vocabulary(vocabulary)

    def text(ids: np.ndarray) -> str:
        return b"".join(map(tokens.__getitem__, ids.tolist())).decode()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, mask = None, np.zeros(0, "<u4"), np.zeros(0, bool)
        for batch in batches:
            out = []
            for row in batch.drop_columns(["conv_id"]).to_pylist():
                if row["block_id"] != block:
                    block, held, mask = row["block_id"], np.zeros(2 * BLOCK_TOKENS, "<u4"), np.zeros(2 * BLOCK_TOKENS, bool)
                own = np.frombuffer(row["ids"], "<u4")
                stop = row["start"] + len(own)
                if stop > len(held):
                    held, mask = np.resize(held, 2 * stop), np.concatenate([mask, np.zeros(2 * stop - len(mask), bool)])
                held[row["start"]:stop] = own
                for s in row["loss"]:
                    mask[s["start"]:s["stop"]] = True
                at = np.concatenate([np.arange(s["start"], s["stop"]) for s in [*row["attends"], {"start": row["start"], "stop": stop}]])
                edges = np.flatnonzero(np.diff(np.concatenate([[False], mask[at], [False]])))
                formatted = text(held[at])
                out.append((formatted, [{"role": r, "text": t} for r, t in parse_turns(formatted)],
                            [unescape(text(held[at[a:b]])) for a, b in zip(edges[::2], edges[1::2], strict=True)]))
            kinds = [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.list_(pa.string())]
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], ["conv_id", "formatted", "turns", "trained"])

    rows = trees.select("conv_id", "block_id", "start", "attends", "loss", "ids").repartition("block_id")
    kind = trees.schema["conv_id"].dataType.simpleString()
    own_last = [F.col("block_id"), F.col("start"), F.octet_length("ids").desc()]
    return rows.sortWithinPartitions(*own_last).mapInArrow(
        read, f"conv_id {kind}, formatted string, turns array<struct<role: string, text: string>>, trained array<string>")


def conversation_digests(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Format all conversations and digest what can be read back from the trees."""
    back = read_conversations(grow_trees(conversations, vocabulary), vocabulary)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
