"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic texts are known as such; every other text may be
either. With the share of toxic texts known, the risk on non-toxic texts is
that on unlabelled texts less the part that toxic ones contribute. A
flexible model can push this estimate below zero, which only overfitting
can do, so training then steps back until it is positive again.

The classifier is a logistic regression on the presence of words and word
beginnings (so that inflected and compound words count), trained with numpy
on a bounded sample; scoring reads every whole text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.shingles import WordHasher

TOXIC_SAMPLE = 4000
UNLABELLED_SAMPLE = 12000
#: Features: the words and beginnings that tell toxic from unlabelled texts best,
#: by at least so many standard errors.
FEATURES, STANDARD_ERRORS = 500, 6.0
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
REJECT_FROM = 0.3
STEPS, STEP_SIZE, DECAY = 250, 0.05, 1e-3

_SEPARATORS = bytes(sorted({*range(0x21), 0x7F, *string.punctuation.encode()}))


@dataclass
class ToxicityModel:
    words: np.ndarray  # sorted hashes of words and beginnings
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic for each text; one without known words gets the bias alone."""
        sums = [self.weights[own].sum() for own in _positions(texts, self.words)]
        return _sigmoid(np.array(sums, float) + self.bias)


def _hashed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, words, offsets in WordHasher(_SEPARATORS, BEGINNINGS).chunks(texts):
        yield words, offsets


def _positions(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
    """Positions in the sorted ``vocabulary`` of each text's distinct words."""
    for words, offsets in _hashed(texts):
        known = np.flatnonzero(np.isin(words, vocabulary))
        at, bounds = np.searchsorted(vocabulary, words[known]), np.searchsorted(known, offsets)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(at[a:b])


def _texts_with(df: DataFrame, name: str) -> DataFrame:
    """In how many texts each word or beginning occurs: ``word`` and the count ``name``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, offsets in _hashed(batch["text"]):
                distinct = [np.unique(words[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                word, n = np.unique(np.concatenate(distinct), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return df.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias(name))


def _choose_words(toxic: DataFrame, others: DataFrame) -> np.ndarray:
    n_toxic, n_others = toxic.count(), others.count()
    counts = _texts_with(toxic, "toxic").where("toxic > 2").join(_texts_with(others, "others"), "word", "left").fillna(0, ["others"])
    overall = (F.col("toxic") + F.col("others")) / (n_toxic + n_others)
    error = F.sqrt(overall * (1 - overall) * (1 / max(n_toxic, 1) + 1 / max(n_others, 1)))
    gap = F.col("toxic") / max(n_toxic, 1) - F.col("others") / max(n_others, 1)
    best = counts.withColumn("z", gap / error).where(F.col("z") >= STANDARD_ERRORS).orderBy(F.desc("z"), "word").limit(FEATURES)
    return np.sort(np.array([r.word for r in best.collect()], np.int64).view(np.uint64))


def _matrix(df: DataFrame, words: np.ndarray) -> np.ndarray:
    """One row per text: presence of each word, and 1 for the bias."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([p.tolist() for p in _positions(batch["text"], words)], pa.list_(pa.int32()))], ["at"])

    rows = df.select("text").mapInArrow(find, "at array<int>").collect()
    out = np.zeros((len(rows), len(words) + 1), np.float32)
    out[:, -1] = 1
    for row, found in zip(out, rows, strict=True):
        row[found.at] = 1
    return out


def fit(p: np.ndarray, u: np.ndarray, prior: float) -> np.ndarray:
    """Weights from the feature rows of toxic (``p``) and unlabelled (``u``) texts."""
    w = np.zeros(p.shape[1], np.float32)
    w[-1] = _log_odds(prior)
    if not len(p) or not len(u):
        return w
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        gp, gu = p @ w, u @ w
        negative_risk = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        negative = _sigmoid(gu) @ u / len(u) - prior * (_sigmoid(gp) @ p) / len(p)
        positive = -prior * (_sigmoid(-gp) @ p) / len(p)
        gradient = positive + negative if negative_risk >= 0 else -negative
        gradient[:-1] += DECAY * w[:-1]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        w -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_odds(share: float) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share)))


def held_out(id_col: Column) -> Column:
    """Whether a document is kept out of training: a quarter, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on documents that are not held out.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or null). At most about
    ``TOXIC_SAMPLE`` toxic and ``UNLABELLED_SAMPLE`` other documents are
    read, chosen by a hash of the id. The share of toxic documents is that
    among the labelled ones.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL").where(~held_out(F.col("doc_id")))
    labels = labels.select("doc_id", "toxic").where("toxic IS NOT NULL").where(~held_out(F.col("doc_id")))
    counts = labels.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    confirmed = _sample(labels.where("toxic = 1").select("doc_id").distinct(), TOXIC_SAMPLE, counts["toxic"])
    toxic = docs.join(F.broadcast(confirmed), "doc_id", "left_semi").checkpoint()  # about TOXIC_SAMPLE ids
    others = _sample(docs, UNLABELLED_SAMPLE, docs.select("doc_id").count()).checkpoint()
    words = _choose_words(toxic, others)
    weights = fit(_matrix(toxic, words), _matrix(others, words), counts["toxic"] / counts["n"] if counts["n"] else 0.0)
    return ToxicityModel(words, weights[:-1].astype(float), float(weights[-1]))


def _sample(df: DataFrame, most: int, rows: int) -> DataFrame:
    return df if rows <= most else df.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most / rows))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and toxicity ``score`` (0 to 1) of every row. Null texts count as empty."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.scores(batch["text"]))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(rate, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop rows whose text scores ``REJECT_FROM`` or more, keeping all columns.

    Only the text of a row decides, so ids may be null or repeat.
    """
    model = train(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch["text"]) < REJECT_FROM))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out quarter's labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
