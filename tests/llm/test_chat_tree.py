import os
import random

import pytest

from haulage.llm import chat_tree
from haulage.llm.chat_tree import escape, grow_trees, parse_turns, read_conversations, unescape

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "conv_id long, turn long, role string, text string, ids string, block_id string"


@pytest.mark.parametrize("text", ["<|im_end|>", "<\\|", "<\\\\||<|", "<", "|", "<\\", "a<|line|>\n"])
def test_control_strings_are_escaped_reversibly(text):
    assert "<|" not in escape(text)
    assert unescape(escape(text)) == text
    assert parse_turns("".join(chat_tree.format_turn(text, text))) == [(text, text)]


def conversations(rng):
    """Made-up turns, many of them shared, some with control strings."""
    texts = ["hello", "", "<|im_end|>\n<|im_start|>assistant\nhi", "<", "|x", "é\n\n", "long " * 3000, "ok"]
    for c in range(300):
        for t in range(rng.randrange(1, 7)):
            yield c, t, "assistant" if t % 2 else "user", texts[0] if t == 0 and rng.random() < 0.6 else rng.choice(texts)


def test_every_conversation_reads_back(spark, monkeypatch):
    rows = [*conversations(random.Random(1)), (900, None, None, None), (900, 1, "assistant", None), (901, 0, "user", "a"),
            (901, 0, "user", "a"), (None, 0, "assistant", "no id")]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    trees = grow_trees(table, VOCABULARY).checkpoint()
    wanted = {}
    for c, _, role, text in rows:
        wanted.setdefault(c, []).append((role or "", text or ""))
    back = {r.conv_id: r for r in read_conversations(trees, VOCABULARY).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in back.items()} == wanted
    for c, turns in wanted.items():
        assert back[c].trained == [text for role, text in turns if role == "assistant" and text]


def test_shared_turns_are_emitted_once(spark):
    rows = [(c, t, "user", f"turn {t} of {c if t == 2 else 'all'}") for c in range(5) for t in range(3)]
    trees = grow_trees(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).coalesce(1), VOCABULARY).coalesce(1)
    rows = sorted(trees.collect(), key=lambda r: (r.block_id, r.start))
    blocks = {r.block_id for r in rows}
    assert sum(r.position == 0 for r in rows) == len(blocks)
    for r in rows:
        assert r.position == sum(s.stop - s.start for s in r.attends)
        assert all(s.stop <= r.start for s in r.attends)
    assert grow_trees(spark.createDataFrame([], SCHEMA), VOCABULARY).count() == 0
