import datetime as dt
import random

from haulage.plans.stays import overstays

START = dt.datetime(2024, 12, 1)


def long_stays(times):
    """Plain walk over one plate's sightings."""
    found, arrived, last, overdue = [], None, None, None
    for at in [*sorted(times), dt.datetime.max]:
        if last is None or at - last > dt.timedelta(hours=24):
            if overdue:
                found.append((arrived, overdue))
            arrived, overdue = at, None
        if not overdue and at - arrived > dt.timedelta(hours=72):
            overdue = at
        last = at
    return found


def test_same_stays_as_a_walk_over_the_sightings(spark):
    draw = random.Random(5)
    rows = []
    for plate in map(str, range(60)):
        at = START
        for _ in range(draw.randrange(1, 40)):
            at += dt.timedelta(hours=draw.choice([1, 5, 12, 23, 24, 24, 25]), microseconds=draw.choice([0, 0, 1]))
            rows += [(plate, at)] * draw.choice([1, 1, 2])
    wanted = {(p, *stay) for p in {p for p, _ in rows} for stay in long_stays({at for q, at in rows if q == p})}
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, START), ("", START), ("x", None)], "plate string, scraped_at timestamp_ntz")
    found = list(map(tuple, overstays(table).collect()))
    assert len(found) == len(set(found)) and set(found) == wanted and len(wanted) > 20


def test_limits_themselves_are_not_passed(spark):
    day = dt.timedelta(days=1)
    rows = [("exact", START + day * i) for i in range(4)] + [("later", START + day * i + dt.timedelta(microseconds=i // 3)) for i in range(4)]
    assert overstays(spark.createDataFrame(rows, "plate string, scraped_at timestamp_ntz")).count() == 0
