"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of the hashed shingles gives two signature values, its least and its
greatest, so half as many hashes are evaluated.  Documents with equal shingle sets are
one class.  Classes whose signatures agree on a whole band meet in a bucket, which is
compared block by block: first by signatures, then, for the texts that remain, by their
full shingle sets.  A block reports only the links that join groups, never all pairs,
and a large bucket is spread over many blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prospectlens.llm.links import group_links
from prospectlens.llm.shingles import shingle_set

BANDS, BAND_ROWS = 16, 5
PERMUTATIONS = BANDS * BAND_ROWS // 2
_MULTIPLIERS = np.random.default_rng(11).integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1_000_000
#: Signatures of 80 values estimate a similarity to within 0.04; five times that is allowed for.
ESTIMATE_SLACK = 0.2


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least and greatest value under each permutation, cut to 16 bits, in bands."""
    least, greatest = np.empty(PERMUTATIONS, np.uint64), np.empty(PERMUTATIONS, np.uint64)
    for i, multiplier in enumerate(_MULTIPLIERS):
        moved = shingles * multiplier
        least[i], greatest[i] = moved.min(), moved.max()
    values = np.concatenate((least, greatest))
    return ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.uint16)


def _described(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, text_key, n_shingles, class (digest of the shingle set, null without words) and signature."""
    def describe(batches):
        for batch in batches:
            sizes, classes, signatures = [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text or b"")
                sizes.append(len(shingles))
                classes.append(xxhash.xxh3_128_digest(shingles) if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                                              pa.array(classes, pa.binary()), pa.array(signatures, pa.binary())], names=schema.names)

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("n_shingles", T.LongType()), T.StructField("class", T.BinaryType()),
                           T.StructField("signature", T.BinaryType())])
    return rows.mapInArrow(describe, schema)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, dict[str, list]]]:
    """Rows of one block at a time, from a partition sorted by block."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(x.to_pylist() for x in batch.columns)):
            if row[0] != key:
                if rows:
                    yield key, list(zip(*rows))
                key, rows = row[0], []
            rows.append(row)
    if rows:
        yield key, list(zip(*rows))


def _similar_pairs(signatures: np.ndarray, band: int, left: np.ndarray, right: np.ndarray, sizes: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each left row the later right rows that first meet it in this band and may reach the similarity."""
    bands = signatures.reshape(len(signatures), BANDS, BAND_ROWS)
    for i in left:
        others = right[right > i] if left is right else right
        near = others[np.minimum(sizes[others], sizes[i]) >= least * np.maximum(sizes[others], sizes[i])]
        near = near[(signatures[near] == signatures[i]).mean(1) >= least - ESTIMATE_SLACK]
        if band and len(near):
            near = near[~(bands[near, :band] == bands[i, :band]).all(2).any(1)]
        if len(near):
            yield i, near


def _sides(side: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers to compare: of one part with itself (side 0), or of two parts (1 and 2)."""
    side = np.array(side)
    if not side.any():
        every = np.arange(len(side))
        return every, every
    return np.flatnonzero(side == 1), np.flatnonzero(side == 2)


def _blocks(classes: DataFrame) -> DataFrame:
    """block, side, band and the class's columns: every two classes of a bucket meet in just one block.

    A bucket of n parts has a block for each part and each two parts; the rows of a part go to n blocks.
    """
    buckets = F.posexplode(F.array(*(F.xxhash64(F.substring("signature", 1 + 2 * BAND_ROWS * i, 2 * BAND_ROWS)) for i in range(BANDS)))).alias("band", "bucket")
    members = classes.select("class", "n_shingles", buckets)
    stats = members.groupBy("band", "bucket").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("volume")).where("n > 1")
    parts = F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("volume") / BLOCK_SHINGLES)).cast("int")
    rows = members.join(stats.select("band", "bucket", parts.alias("parts")), ["band", "bucket"])
    rows = rows.withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    side = F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2)
    block = F.struct("band", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    # Signatures join only now, when most classes have turned out to be alone.
    rows = rows.select(F.to_json(block).alias("block"), side.alias("side"), "band", "class")
    return rows.join(classes.select("class", "n_shingles", "signature"), "class").select("block", "side", "band", "class", "n_shingles", "signature")


def _sorted_by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block", "class")


def _verified_links(candidates: DataFrame, percent: int) -> DataFrame:
    """Links between classes (a, b) whose full shingle sets reach the similarity, as few as connect each block."""
    def compare(batches):
        for _, columns in _runs(batches):
            _, side, band, classes, sizes, signatures, texts = columns
            sets = [shingle_set(x) for x in texts]
            sizes, values = np.array(sizes), np.frombuffer(b"".join(signatures), np.uint16).reshape(len(sizes), -1)
            root = np.arange(len(sizes))
            found = []
            left, right = _sides(side)
            for i, near in _similar_pairs(values, band[0], left, right, sizes, percent / 100):
                for j in near:
                    if root[i] != root[j]:
                        common = len(sets[i]) + len(sets[j]) - len(_union(sets[i], sets[j]))
                        if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                            found.append((classes[i], classes[j]))
                            root[root == root[j]] = root[i]
            for part in batched(found, 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*part)], names=["a", "b"])

    return _sorted_by_block(candidates).mapInArrow(compare, "a binary, b binary")


def _union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    both = np.sort(np.concatenate((a, b)), kind="stable")
    return both[np.concatenate(([True], both[1:] != both[:-1]))]


def _may_match(blocks: DataFrame, percent: int) -> DataFrame:
    """The rows of each block that have a partner by signature and size."""
    def choose(batches):
        for _, columns in _runs(batches):
            block, side, band, classes, sizes, signatures = columns
            values = np.frombuffer(b"".join(signatures), np.uint16).reshape(len(sizes), -1)
            kept = np.zeros(len(sizes), dtype=bool)
            for i, near in _similar_pairs(values, band[0], *_sides(side), np.array(sizes), percent / 100):
                kept[i] = kept[near] = True
            for part in batched(np.flatnonzero(kept), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for i in part], field.type) for x, field in zip(columns, types)], schema=types)

    types = pa.schema([("block", pa.string()), ("side", pa.int32()), ("band", pa.int32()), ("class", pa.binary()), ("n_shingles", pa.int64()),
                       ("signature", pa.binary())])
    return _sorted_by_block(blocks).mapInArrow(choose, "block string, side int, band int, class binary, n_shingles long, signature binary")


def _grouped(docs: DataFrame, percent: int, id_col: str, text_col: str) -> DataFrame:
    """id, text_key, n_shingles and group (a class of the linked ones, null without words) of every row."""
    rows = _described(docs, id_col, text_col).checkpoint()
    classes = rows.where(F.col("class").isNotNull()).groupBy("class").agg(F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"),
                                                                         F.min(F.struct("id", "text_key")).alias("first"))
    candidates = _may_match(_blocks(classes), percent).checkpoint()
    # One row for each class that may match: its text is read again for the full comparison.
    sources = candidates.select("class").distinct().join(classes.select("class", "first"), "class").select("class", "first.*")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.xxhash64(text_col).alias("text_key"))
    same = texts["id"].eqNullSafe(sources["id"]) & (texts["text_key"] == sources["text_key"])
    texts = texts.join(sources, same).select("class", "text").dropDuplicates(["class"])
    links = _verified_links(candidates.join(texts, "class").select("block", "side", "band", "class", "n_shingles", "signature", "text"), percent)
    groups = group_links(links).withColumnsRenamed({"item": "class", "root": "group"})
    joined = rows.join(groups, "class", "left")
    return joined.select("id", "text_key", "n_shingles", F.coalesce("group", "class").alias("group"))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_shingles, component_id (smallest id of the group) and kept (the id is that one) of every row.

    Two documents are linked if their sets of five-word shingles have at least ``percent`` hundredths of
    their union in common; groups are linked documents and all that can be reached from them.
    Texts without words (null and empty ones too) have no shingles and are linked with nothing.
    Repeated rows are in one group, other columns are ignored, an empty table gives no rows.
    """
    rows = _grouped(docs, percent, id_col, text_col)
    least = rows.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("id").alias("least"))
    component: Column = F.coalesce("least", "id")
    return rows.join(least, "group", "left").select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                                                    F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` but for all except one of each group: the one of the smallest id stays.

    Rows without words all stay, unless they repeat the id and text of another.
    """
    rows = _grouped(docs, percent, id_col, text_col)
    first = F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("first")
    kept = rows.where(F.col("group").isNotNull()).groupBy("group").agg(first).select("first.id", "first.text_key")
    kept = kept.unionByName(rows.where(F.col("group").isNull()).select("id", "text_key").distinct())
    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
    match = whole["id"].eqNullSafe(kept["id"]) & (whole["text_key"] == kept["text_key"])
    return whole.join(kept, match, "left_semi").dropDuplicates(["id", "text_key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.85, and which one of each group to keep."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
