import random

import numpy as np
import pyarrow as pa

from haulage.llm import near_dedup
from haulage.llm.exact_dedup import drop_exact_duplicates
from haulage.llm.near_dedup import drop_near_duplicates, least_collisions, near_duplicates


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, percent=85):
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def family(rng, first_id, copies, length, edits):
    base = [f"w{rng.randrange(5000)}" for _ in range(length)]
    for i in range(copies):
        words = list(base)
        for _ in range(rng.randrange(edits + 1)):
            words[rng.randrange(length)] = f"e{rng.randrange(10**6)}"
        yield first_id + i, " ".join(words)


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_same_groups_as_brute_force(documents):
    rng = random.Random(5)
    rows = [r for g in range(12) for r in family(rng, 100 * g, 12, rng.choice([8, 60, 300]), 6)]
    rows += [(5000, None), (5001, ""), (5002, " \t\n"), (5003, "One two"), (5004, "ONE\x0btwo "), (5005, "één x"),
             (5006, "ÉÉN x"), (5007, "long " * 60000 + "end of it"), (5008, "long " * 60000 + "end of it")]
    rng.shuffle(rows)
    assert found(near_duplicates(documents(rows))) == brute_force(rows)


def test_large_groups_are_split_into_lists_and_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "LIST_ROWS", 10)
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 7)
    monkeypatch.setattr(near_dedup, "MEMBERS_SENT", 100)
    rows = list(family(random.Random(8), 0, 60, 80, 5))
    assert found(near_duplicates(documents(rows))) == brute_force(rows)


def test_texts_apart_from_their_cluster_keep_their_links(documents, monkeypatch):
    """Families of which none is similar to another, in one cluster by a frequent value."""
    monkeypatch.setattr(near_dedup, "LIST_ROWS", 3)
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 6)
    rng = random.Random(3)
    shared = " ".join(f"s{i}" for i in range(40))
    rows = [(i, f"{shared} {t}") for g in range(8) for i, t in family(rng, 100 * g, 9, 30, 3)]
    assert found(near_duplicates(documents(rows))) == brute_force(rows)


def test_different_texts_under_one_id_stay(documents):
    rows = [(1, "one text about trucks and borders"), (1, "another text about ships"), (1, "another text about ships"), (2, "another text about ships")]
    assert sorted(r.text[:5] for r in drop_near_duplicates(documents(rows)).collect()) == ["anoth", "one t"]
    assert sorted((r.doc_id, r.text[:5]) for r in drop_exact_duplicates(documents(rows)).collect()) == [(1, "anoth"), (1, "one t")]


def test_lower_limits_compare_more_pairs(documents):
    assert [least_collisions(p) for p in (100, 85, 80, 1)] == [32, 16, 13, 1]
    rows = [r for g in range(12) for r in family(random.Random(g), 100 * g, 12, 60, 9)]
    assert found(near_duplicates(documents(rows), percent=60)) == brute_force(rows, 60)


def test_groups_cross_batches():
    batch = pa.RecordBatch.from_pydict({"key": np.repeat(np.arange(400), 17)})
    groups = [
        t["key"][int(a)].as_py()
        for t, starts in near_dedup._groups(iter([batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)]), ["key"])
        for a in starts[:-1]
    ]
    assert groups == list(range(400))


def test_one_document_of_each_group_stays(spark, documents):
    same = "a b c d e f g h"
    rows = [(3, same), (1, same), (1, same), (2, "other words than those here"), (None, same), (4, None)]
    docs = documents(rows)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 2, 4]
    assert near_duplicates(docs.limit(0)).count() == 0
