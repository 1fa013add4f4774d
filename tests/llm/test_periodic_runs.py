import hashlib
import random

from pyspark.sql import functions as F

from haulage.llm.periodic_runs import collapse_runs, run_digests


def brute_force(words):
    """Every run, by comparing all words at all distances."""
    runs = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            run = words[start:i + q]
            if i > start and len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                runs.append((start, len(run), q))
            i = max(i, start + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    repeated = {i for start, n, q in runs for i in range(start + q, start + n)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_runs_equal_brute_force(documents):
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, "a " * 9), (4, "a\x1ca " * 7), (4, "A a " * 5)]
    for i in range(10, 300):
        words = []
        for _ in range(rng.randrange(6)):
            base = [rng.choice("abcdefghijklmnop"[:rng.choice([1, 2, 3, 16])]) for _ in range(rng.randrange(1, 14))]
            words += base * rng.randrange(1, 8) + base[:rng.randrange(len(base))]
        rows.append((i, rng.choice([" ", "\n  ", "\t"]).join(words)))
    docs = documents(rows).withColumnsRenamed({"component_id": "runs", "kept": "collapsed"})
    wanted = []
    for i, text in rows:
        words = (text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = brute_force(words)
        wanted.append((i, tuple(runs), collapsed(words, runs)))
    found = [(r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in collapse_runs(docs).collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)
    assert sum(len(runs) for _, runs, _ in wanted) > 100


def test_digests(documents):
    long = " ".join(f"w{i * i % 7919}" for i in range(60_000))
    found = {r.doc_id: r for r in run_digests(documents([(1, "x y " * 4 + "z " * 8), (2, None), (3, long)])).collect()}
    first = found[1]
    assert first[1:6] == (2, 0, 8, 2, 4000)  # of two runs of eight words, the first counts
    assert first.runs_sha256 == hashlib.sha256(b"0,8,2\n8,8,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x y z").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert found[2][1:] == (0, None, None, None, None, empty, empty)
    assert found[3][1:6] == (1, 0, 60_000, 7919, 7576)


def test_no_rows(documents):
    assert collapse_runs(documents([])).agg(F.count("*")).first()[0] == 0
