"""Recognising trucks and companies whose plate or name is spelt otherwise."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.operators.near_text import near_texts

#: What two companies can have in common besides their name.
SHARED = ("country_id", "phone", "email")
#: Companies with a more frequent name are only compared with records that have their phone or email.
FREQUENT_NAME = 100
LEAST_PROBABILITY = 0.5


def misread_plate_matches(misreads: DataFrame, transport_line: DataFrame) -> DataFrame:
    """Registered plates that differ from a ``misread`` by exactly one character.

    ``lines`` counts the transport lines with that plate, ``candidates`` the
    plates found for the misread. Case, blanks and dashes count as characters.
    """
    lines = transport_line.where("plate_number IS NOT NULL").groupBy("plate_number").agg(F.count("*").alias("lines"))
    near = near_texts(misreads, lines, "misread", "plate_number").where(F.levenshtein("misread", "plate_number") == 1)
    candidates = F.count("*").over(Window.partitionBy("misread"))
    return near.join(lines, "plate_number").select("misread", "plate_number", "lines", candidates.alias("candidates"))


def _plain(name: str) -> F.Column:
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def _agreement(field: str) -> F.Column:
    """1: same value, 0: another one, -1: not known on both sides."""
    return F.coalesce((F.col(f"r_{field}") == F.col(f"c_{field}")).cast("int"), F.lit(-1)).alias(field)


def comparable_pairs(records: DataFrame, companies: DataFrame) -> DataFrame:
    """Records and companies with almost the same name, and what else they have in common."""
    left = records.select("record_id", _plain("name").alias("r_name"), *[F.col(c).alias(f"r_{c}") for c in SHARED])
    right = companies.select(F.col("id").alias("company_id"), _plain("name").alias("c_name"), *[F.col(c).alias(f"c_{c}") for c in SHARED])
    names = near_texts(left, right, "r_name", "c_name").withColumn("edits", F.levenshtein("r_name", "c_name"))
    frequent = right.groupBy("c_name").count().where(F.col("count") > FREQUENT_NAME).select("c_name")
    named = left.join(names, "r_name")
    pairs = named.join(right.join(frequent, "c_name", "left_anti"), "c_name")
    namesakes = right.join(frequent, "c_name", "left_semi")
    for field in ("phone", "email"):
        same = namesakes.where(F.col(f"c_{field}").isNotNull()).withColumn(f"r_{field}", F.col(f"c_{field}"))
        pairs = pairs.unionByName(named.join(same, ["c_name", f"r_{field}"]))
    return pairs.select("record_id", "company_id", "edits", *map(_agreement, SHARED)).distinct()


def chance_agreement(companies: DataFrame) -> dict[str, float]:
    """How likely two companies taken at random have the same value, by field."""
    chances = {}
    for field in SHARED:
        counts = companies.where(F.col(field).isNotNull()).groupBy(field).count()
        n = F.sum("count")
        chances[field] = counts.agg(F.sum(F.col("count").cast("double") ** 2) / (n * n)).first()[0] or 0.0
    return chances


def learn_weights(patterns: list[tuple[int, ...]], counts: list[int], chances: dict[str, float]) -> dict[tuple[int, ...], float]:
    """The odds that a pair with a pattern of agreements is one company, by expectation maximisation.

    A pattern is the number of edits in the name, then the agreement in each
    field. How often different companies agree is known from ``chances``;
    how often records of one company do, and how many pairs are such, is
    learned from the patterns alone.
    """
    table, n = np.array(patterns), np.array(counts, float)
    edits = np.unique(table[:, 0], return_inverse=True)[1]
    alike, chance = np.full(len(SHARED), 0.9), np.clip([chances[c] for c in SHARED], 1e-9, 0.999)
    spelt = np.full((2, edits.max() + 1), 1 / (edits.max() + 1))  # shares of edits: same company, different ones
    share = 0.5
    for _ in range(100):
        agree, known = table[:, 1:] == 1, table[:, 1:] >= 0
        ratio = np.where(known, np.where(agree, alike / chance, (1 - alike) / (1 - chance)), 1).prod(axis=1)
        odds = share / (1 - share) * ratio * spelt[0, edits] / spelt[1, edits]
        same = odds / (1 + odds)
        alike = np.clip([((same * n)[agree[:, i]].sum() + 1) / ((same * n)[known[:, i]].sum() + 2) for i in range(len(SHARED))], 1e-6, 1 - 1e-6)
        for side, weight in enumerate((same * n, (1 - same) * n)):
            spelt[side] = (np.bincount(edits, weight) + 1) / (weight.sum() + len(spelt[side]))
        share = np.clip((same * n).sum() / n.sum(), 1e-6, 1 - 1e-6)
    return dict(zip(patterns, odds.tolist(), strict=True))


def link_companies(records: DataFrame, companies: DataFrame) -> DataFrame:
    """For every record of an outside list the company it most likely is.

    ``records`` has ``record_id`` and, like ``companies`` (with ``id``),
    ``name``, ``country_id``, ``phone`` and ``email``, any of which may be
    null. Names may differ by one letter, case and blanks. Returns ``record_id``,
    ``linked_id`` and ``match_probability``, both null if no company is more
    likely right than wrong. Companies that a record can't tell apart share
    its probability. Only counts per pattern of agreement, a few dozen, reach the driver.
    """
    fields = ["edits", *SHARED]
    pairs = comparable_pairs(records, companies).checkpoint()
    found = [(tuple(r[:-1]), r[-1]) for r in pairs.groupBy(*fields).count().collect()]
    ids = records.select("record_id")
    if not found:
        return ids.select("record_id", F.lit(None).cast("long").alias("linked_id"), F.lit(None).cast("double").alias("match_probability"))
    odds = learn_weights([p for p, _ in found], [n for _, n in found], chance_agreement(companies))
    weights = pairs.sparkSession.createDataFrame([(*p, o) for p, o in odds.items()], ", ".join(f"{f} int" for f in fields) + ", odds double")
    best = pairs.join(F.broadcast(weights), fields).groupBy("record_id").agg(
        F.max(F.struct("odds", (-F.col("company_id")).alias("id"))).alias("best"), F.sum("odds").alias("all"))
    chosen = best.select("record_id", (-F.col("best.id")).alias("linked_id"), (F.col("best.odds") / (1 + F.col("all"))).alias("match_probability"))
    return ids.join(chosen.where(F.col("match_probability") > LEAST_PROBABILITY), "record_id", "left")
