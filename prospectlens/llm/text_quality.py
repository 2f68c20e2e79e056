"""Text quality by positive-unlabelled learning.

Only documents known to be good are trusted; all others are unlabelled web text, good
and bad.  A logistic classifier minimises the non-negative unbiased risk: the share of
good text is estimated from the score distribution of the whole corpus, its part of the
unlabelled loss is taken away again, and the remainder is kept from falling below zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prospectlens.llm.shingles import word_hashes

#: Characters with a class of their own; any other byte is a lower-case, upper-case, digit, control or non-ASCII one.
MARKS = " \n.,!?'\"-#$%&*|<>=_/\\:;()"
_CLASS = np.array([MARKS.index(chr(x)) + 5 if chr(x) in MARKS else 1 if 65 <= x <= 90 else 2 if 48 <= x <= 57 else 3 if x < 32 else 4 if x >= 128 else 0
                   for x in range(256)], dtype=np.int64)
_CLASSES = len(MARKS) + 5
SHAPES = 8
FEATURES = SHAPES + _CLASSES + _CLASSES**2


def text_features(text: bytes) -> np.ndarray:
    """Shares of repeated words, character classes and their pairs in the whole text, on a log scale from 0 to 255."""
    found = np.zeros(FEATURES)
    words = word_hashes(text)
    if len(words):
        counts = np.unique_counts(words).counts
        found[0] = 1 - len(counts) / len(words)
        found[1] = counts.max() / len(words)
        found[2] = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0
        pairs = np.sort(words[1:] * np.uint64(3) + words[:-1])
        found[3] = (pairs[1:] == pairs[:-1]).mean() if len(pairs) > 1 else 0
        found[4] = min(1, len(text) / len(words) / 50)
        found[5] = min(1, len(words) / 20)
        found[6] = min(1, len(words) / 2000)
        kinds = _CLASS[np.frombuffer(text, dtype=np.uint8)]
        found[SHAPES:SHAPES + _CLASSES] = np.bincount(kinds, minlength=_CLASSES) / len(kinds)
        found[SHAPES + _CLASSES:] = np.bincount(kinds[1:] * _CLASSES + kinds[:-1], minlength=_CLASSES**2) / len(kinds)
    return np.rint(255 * np.log1p(1000 * found) / np.log(1001)).astype(np.uint8)


def fit_non_negative_risk(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 500, rate: float = 0.1,
                          penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last is the constant) that minimise the non-negative unbiased risk with logistic loss."""
    good, unlabelled = (np.column_stack((x.astype(np.float32), np.ones(len(x), np.float32))) for x in (good, unlabelled))
    weight, first, second = np.zeros(good.shape[1], dtype=np.float32), 0.0, 0.0
    for step in range(1, steps + 1):
        on_good, on_rest = good @ weight, unlabelled @ weight
        up_good, up_rest = 1 / (1 + np.exp(-on_good)), 1 / (1 + np.exp(-on_rest))
        as_bad_good, as_bad_rest = good.T @ up_good / len(good), unlabelled.T @ up_rest / len(unlabelled)
        bad_risk = np.logaddexp(0, on_rest).mean() - prior * np.logaddexp(0, on_good).mean()
        bad_slope = as_bad_rest - prior * as_bad_good
        if bad_risk >= 0:
            slope = prior * (good.T @ (up_good - 1)) / len(good) + bad_slope
        else:
            slope = -bad_slope  # back to where the risk on bad text is not negative
        slope = slope + penalty * weight
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weight = weight - np.float32(rate) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weight = weight.astype(np.float32)
    return weight.astype(float)


def _matrix(rows) -> np.ndarray:
    return np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(-1, FEATURES) / 255.0


def _drawn(rows: DataFrame, most: int) -> np.ndarray:
    """Features of the `most` rows with the least hashes, in their order.

    Rows are first counted by the leading bits of their hash.  So only rows near the front are sorted, and
    what reaches the driver does not grow with the number of partitions, each of which would send as many as asked for.
    """
    drawn = F.xxhash64("id", "features")
    lead = F.shiftright(drawn, 52)
    last, before = 0, 0
    for last, n in sorted(map(tuple, rows.groupBy(lead.alias("lead")).count().collect())):
        before += n
        if before >= most:
            break
    first = rows.where(lead <= last).orderBy(drawn).select("features").limit(most)
    return _matrix(x[0] for x in first.collect()).astype(np.float32)


def _scored(rows: DataFrame, weight: np.ndarray) -> DataFrame:
    def score(batches):
        for batch in batches:
            chance = 1 / (1 + np.exp(-np.clip(_matrix(batch.column("features").to_pylist()) @ weight[:-1] + weight[-1], -30, 30)))
            yield batch.drop_columns(["features"]).append_column("score", pa.array(chance))

    kept = T.StructType([x for x in rows.schema if x.name != "features"] + [T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(score, kept)


def estimate_good_share(scored: DataFrame) -> float:
    """Share of good text in the corpus: the least ratio of all to trusted documents above any score.

    Bad text scores low, so above a high score nearly all documents are good; score counts of the
    whole corpus, in 100 steps, are all that reaches the driver.
    """
    bins = scored.groupBy(F.least(F.lit(99), F.floor(F.col("score") * 100)).alias("bin")).agg(
        F.count("*").alias("all"), F.count_if("trusted").alias("trusted")).collect()
    every, trusted = np.zeros(100), np.zeros(100)
    for row in bins:
        every[row["bin"]], trusted[row["bin"]] = row["all"], row["trusted"]
    above, good = np.cumsum(every[::-1]), np.cumsum(trusted[::-1])
    if not good[-1]:
        return 0.5
    part = good / good[-1]
    spread = np.sqrt(np.log(400) / 2) * (1 / np.sqrt(above[-1]) + 1 / np.sqrt(good[-1]))
    at = np.where(part >= min(1, 10 * spread), (above / above[-1] + spread) / np.maximum(part, 1e-9), np.inf).argmin()
    return float(np.clip(above[at] / above[-1] / part[at], 0.05, 0.99))


def score_quality(docs: DataFrame, trusted: DataFrame, max_fit_rows: int = 5_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that each document is good text: id and score, a row for each row of ``docs``.

    ``trusted`` lists ids of good documents (column ``id_col``).  The classifier is fitted on at most
    ``max_fit_rows`` trusted and as many unlabelled documents, drawn by a hash; the share of good text
    is counted over all.  Ids and other columns are never features.  Null and empty texts are scored
    like any text without words.  Without trusted documents every score is 0.5.
    """
    def describe(batches):
        for batch in batches:
            features = pa.array((text_features(x or b"").tobytes() for x in batch.column("text").to_pylist()), pa.binary())
            yield batch.drop_columns(["text"]).append_column("features", features)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    described = rows.mapInArrow(describe, T.StructType([rows.schema["id"], T.StructField("features", T.BinaryType())]))
    known = trusted.select(F.col(id_col).alias("id"), F.lit(True).alias("known")).distinct()
    described = described.join(known, "id", "left").select("id", "features", F.col("known").isNotNull().alias("trusted")).checkpoint()
    good, rest = _drawn(described.where("trusted"), max_fit_rows), _drawn(described, max_fit_rows)
    weight = np.zeros(FEATURES + 1)
    if len(good):
        separating = fit_non_negative_risk(good, rest, 0.5, steps=200)
        weight = fit_non_negative_risk(good, rest, estimate_good_share(_scored(described, separating)))
    return _scored(described.select("id", "features"), weight).select(F.col("id").alias(id_col), "score")


def keep_good_text(docs: DataFrame, trusted: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``."""
    # Rows that share an id are told apart by their text.
    whole = docs.select(F.struct("*").alias("row"), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key")).alias("key"), F.col(text_col).alias("text"))
    known = trusted.select(F.struct(F.col(id_col).alias("id")).alias("known")).distinct()
    keyed = whole.select("key", "text")
    trusted_keys = keyed.select("key").join(known, F.col("key.id") == F.col("known.id"), "left_semi")
    poor = score_quality(keyed, trusted_keys, id_col="key", text_col="text").where(F.col("score") < least).select("key").distinct()
    return whole.join(poor, "key", "left_anti").select("row.*")


def is_held_out(id_: Column) -> Column:
    """A third of all documents by a checksum of their id, for measuring quality scores."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of held-out documents are not used, so they can judge it."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    trusted = labels.where((F.col("quality") == 1) & ~is_held_out(F.col("doc_id")))
    scored = score_quality(docs, trusted)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
