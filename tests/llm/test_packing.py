import os
import random

import numpy as np
from tokenizers import Tokenizer

from haulage.llm.byte_bpe import read_vocabulary
from haulage.llm.packing import balance, cost, encoding, pack_documents, split_by_powers, token_ids

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_token_lies_in_one_full_sequence(documents):
    rng = random.Random(9)
    rows = [(i, " ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([0, 3, 200, 2500])))) for i in range(120)]
    rows += [(500, None), (501, "")]
    texts = {i: t or "" for i, t in rows}
    wanted = Tokenizer.from_file(VOCABULARY)
    pieces = pack_documents(documents(rows).repartition(3), VOCABULARY).collect()
    documents_back, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        tokens = documents_back.setdefault(p.doc_id, [])
        assert (len(tokens), len(ids)) == (p.start, p.length)
        tokens += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert documents_back == {i: wanted.encode(t, add_special_tokens=False).ids + [0] for i, t in texts.items()}
    assert all(p.doc_tokens == len(documents_back[p.doc_id]) for p in pieces)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total <= 1024 and total & (total - 1) == 0
    assert sum(sum(n for _, n in s) < 1024 for s in sequences.values()) <= 3 * 10


def test_very_long_runs_are_encoded_whole():
    vocabulary = tuple(read_vocabulary(VOCABULARY))
    for text in (" " * 1_500_000 + "x", "<|endoftext|> y"):
        ids = np.frombuffer(token_ids(text, encoding(vocabulary)), "<u4")
        assert b"".join(vocabulary[i] for i in ids) == text.encode()


def test_costs_are_balanced():
    rng = random.Random(2)
    pieces = [(i, 0, rng.choice([900, 30, 200, 400])) for i in range(2000)]
    places, left = balance(pieces, 1024, 7)
    spent = {}
    for _, _, n, s, _ in places:
        spent[s] = spent.get(s, 0) + cost(n)
    assert sum(n for _, _, n in left) < 1024
    assert max(spent.values()) < 1.15 * min(spent.values())


def test_rest_and_repeated_rows(documents):
    assert split_by_powers([], 0) == []
    assert [p[2:] for p in split_by_powers([(0, 5, 7)], 3)] == [(4, 3, 0), (2, 4, 0), (1, 5, 0)]
    rows = pack_documents(documents([(1, None), (1, None), (None, "a")]), VOCABULARY).collect()
    assert {i: sum(r.length for r in rows if r.doc_id == i) for i in (1, None)} == {1: 2, None: 2}
    assert pack_documents(documents([]), VOCABULARY).count() == 0
