"""Plates and company names with an error."""

import random
import string

from haulage.operators.near_text import near_texts
from haulage.plans import matching


def edits(a, b):
    """Fewest inserted, deleted and replaced characters."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_plates_equal_all_pairs(spark):
    rng = random.Random(1)
    plate = lambda: "".join(rng.choice("AБ1-") for _ in range(rng.randrange(0, 6)))
    misreads, plates = {plate() for _ in range(150)}, [plate() for _ in range(200)] + [None, None]
    lines = spark.createDataFrame(list(enumerate(plates)), "id int, plate_number string")
    found = matching.misread_plate_matches(spark.createDataFrame([(m,) for m in [*misreads, None]], "misread string"), lines)
    near = {m: {p for p in plates if p is not None and edits(m, p) == 1} for m in misreads}
    assert sorted(map(tuple, found.collect())) == sorted((m, p, plates.count(p), len(ps)) for m, ps in near.items() for p in ps)


def test_near_texts_include_swaps(spark):
    left = spark.createDataFrame([("abcdef",), ("x",), ("",), (None,)], "a string")
    right = spark.createDataFrame([("abdcef",), ("abcdef",), ("acef",), ("abcdefgh",), ("",)], "b string")
    found = {tuple(r) for r in near_texts(left, right, "a", "b").collect()}
    assert found == {("abcdef", "abdcef"), ("abcdef", "abcdef"), ("x", ""), ("", "")}


def company_rows(rng, n):
    words = ["".join(rng.choice(string.ascii_lowercase) for _ in range(rng.randrange(4, 9))) for _ in range(n)]
    return [(i, f"{w} {rng.choice(['UAB', 'GmbH', 'SIA'])}", rng.randrange(9), f"+{i}1", f"{w}{i}@mail.example") for i, w in enumerate(words)]


def test_misspelt_companies_are_linked(spark):
    rng = random.Random(2)
    companies = company_rows(rng, 400)
    companies += [(1000 + i, companies[0][1].upper(), rng.randrange(9), f"+77{i}", None) for i in range(150)]  # a frequent name
    companies += [(2000, "twin GmbH", 1, None, None), (2001, "Twin  gmbh ", 1, None, None), (2002, None, 1, None, None)]
    records = []
    for i, name, country, phone, email in companies[1:300]:
        at = rng.randrange(1, 4)
        name = rng.choice([name[:at] + name[at + 1:], name[:at] + "ö" + name[at + 1:], name[:at] + name[at + 1] + name[at] + name[at + 2:]])
        records.append((i, name, country, phone if rng.random() < 0.5 else None, email if rng.random() < 0.5 else None))
    records += [(1007, companies[0][1], None, "+777", None), (3000, companies[0][1], None, None, None),
                (3001, "twiin gmbh", 1, None, None), (3002, "unknown forwarder", 1, "+1", None), (3003, None, None, None, None)]
    columns = "{} long, name string, country_id int, phone string, email string"
    links = matching.link_companies(spark.createDataFrame(records, columns.format("record_id")), spark.createDataFrame(companies, columns.format("id")))
    found = {r.record_id: r.linked_id for r in links.collect()}
    assert len(found) == len(records)
    right = [found[i] == i for i, *_ in records[:299]]
    assert sum(right) > 0.95 * len(right)
    assert found[1007] == 1007
    assert [found[i] for i in (3000, 3001, 3002, 3003)] == [None] * 4  # many namesakes, twins, no company, no name


def test_no_records(spark):
    columns = "{} long, name string, country_id int, phone string, email string"
    empty = [spark.createDataFrame([], columns.format(c)) for c in ("record_id", "id")]
    assert matching.link_companies(*empty).count() == 0
