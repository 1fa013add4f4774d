import random
import re
from collections import Counter

from haulage.llm.spelling import minimal_acceptor, near_words, one_edit_pairs, spelling_variants


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x), default=None) for w, v in near.items()}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_brute_force(documents):
    rng = random.Random(6)
    words = ["transport", "Größeres", "customs", "aaaaaaa", "ababab", "ÿÿÿÿÿÿ", "border"]
    texts = [None, "", "1234 ?", "short words only", ("z" * 3000 + " ") * 5 + ("z" * 2999 + " ") * 30]
    for _ in range(120):
        line = []
        for _ in range(60):
            word = rng.choice(words)
            for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
                i = rng.randrange(len(word))
                word = word[:i] + rng.choice(["", "a", "b", word[i] * 2]) + word[i + 1:]
            line.append(word)
        texts.append(rng.choice([" ", "-", "\n"]).join(line))
    docs = documents([(i % 50 or None, t) for i, t in enumerate(texts)]).withColumnsRenamed({"component_id": "word", "kept": "n"})
    wanted = brute_force(texts)
    assert set(map(tuple, spelling_variants(docs).collect())) == wanted
    assert sum(w[1] != w[2] and w[1] is not None for w in wanted) > 3  # chains of two forms
    assert spelling_variants(documents([])).count() == 0


def test_large_partitions_are_split_again(spark):
    rng = random.Random(7)
    words = sorted({"same" + "".join(rng.choice("abcd") for _ in range(rng.randrange(4, 9))) + "end" for _ in range(700)})
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = near_words(rows, partition_words=5).collect()
    assert sorted((r.word, r.near) for r in found) == sorted((a, b) for a in words for b in words if a != b and is_near(a, b))
    assert all(words[r.near_n] == r.near for r in found)


def test_acceptor_is_minimal():
    words = sorted(a + b + c for a in ("in", "ex", "") for b in ("port", "hale") for c in ("", "d", "s"))
    states = minimal_acceptor(words)
    # port and hale go on alike; so do in- and ex- after their first letters.
    assert len(states) == 12
    assert one_edit_pairs(["", "a", "aa", "ab", "b"]) != []
    assert sorted(tuple(sorted(p)) for p in one_edit_pairs(["", "a", "aa", "ab", "b"])) == [(0, 1), (0, 4), (1, 2), (1, 3), (1, 4), (2, 3), (3, 4)]
