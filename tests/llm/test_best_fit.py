import os
import random

import numpy as np
from tokenizers import Tokenizer

from haulage.llm.best_fit import OpenSequences, best_fit_pack

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_every_token_once(documents):
    rng = random.Random(4)
    words = ["Straße", "naïve,", "été", " x y", "<|endoftext|>", "it's", "ΣΑΣ", "\x1c", "42", "🙂"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([0, 3, 40, 300])))) for i in range(150)]
    rows += [(500, None), (501, ""), (501, "again"), (None, "  two\n\n lines "), (502, "y" * 20_000)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    pieces = best_fit_pack(documents(rows).repartition(2), TOKENIZER, room=256).collect()
    texts, sequences, back = {}, {}, []
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length and p.offset == sequences.get(p.sequence_id, 0) and p.start == 256 * p.piece
        sequences[p.sequence_id] = p.offset + p.length
    for p in sorted(pieces, key=lambda p: p.piece):
        assert p.length == 256 or p.ids.endswith((1).to_bytes(4, "little"))
        if p.doc_id != 501:
            texts.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
        else:
            back.append(np.frombuffer(p.ids, "<u4").tolist())
    wanted = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    assert sorted(back) == sorted([[1], wanted.pop(501)]) and texts == wanted
    assert max(sequences.values()) <= 256
    assert len(sequences) <= 1.1 * sum(sequences.values()) / 256 + 2
    assert best_fit_pack(documents([]), TOKENIZER).count() == 0


def test_pieces_go_to_the_fullest_sequence_with_room():
    sequences = OpenSequences(room=10, most=2, first=5)
    assert [sequences.place(n) for n in (4, 7, 3, 6)] == [(5, 0), (6, 0), (6, 7), (5, 4)]
    assert [sequences.place(n) for n in (8, 7)] == [(7, 0), (8, 0)]
    assert sequences.place(9) == (9, 0)  # closes sequence 7, which has 2 free
    assert sequences.place(2) == (8, 7)
    assert [sequences.place(n) for n in (1, 1, 10)] == [(8, 9), (9, 9), (10, 0)]


def test_places_equal_a_plain_search():
    rng = random.Random(8)
    sequences, free, following = OpenSequences(room=50, most=6, first=0), {}, 0
    for _ in range(3000):
        n = rng.randrange(1, 51)
        space = min((s for s in free.values() if s >= n), default=None)
        sequence, offset = sequences.place(n)
        if space is None:
            if len(free) == 6:
                # Which of several equally full ones closes is open.
                closing = min(free.values())
                del free[next(s for s, left in free.items() if left == closing and s not in sum(sequences._by_space.values(), []))]
            assert (sequence, offset) == (following, 0)
            free[sequence], following = 50, following + 1
        assert 50 - offset == free[sequence] and (space is None or free[sequence] == space)
        free[sequence] -= n
        if not free[sequence]:
            del free[sequence]
