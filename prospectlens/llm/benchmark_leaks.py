"""Benchmark items that leaked into documents, by SimHash of item-sized windows.

A window of a document as long as an item is compared with the items of that length by
60-bit SimHash fingerprints.  These are cut into one block more than the radius: two
fingerprints within the radius agree on at least one whole block, so a join on blocks
finds them all.  Of windows with a similarity of 0.8, about 3 in 10,000 differ in more bits than
the radius and are lost (simulated with random shingles); more alike ones are lost less often.  Candidates are then confirmed by the exact similarity of their word
shingles, plain or weighted.

Only windows that begin where an item's shingle begins to match are fingerprinted.  A
window without any such place shares no shingle with any item and has similarity 0, and
moving a window's start to its first match never lowers its similarity, so this loses no leak.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
RADIUS = 19
BLOCK_BITS = 3
#: A count of up to 14 bits and its carry for each of four fingerprint bits, side by side in a 64-bit number.
LANES = sum(1 << (15 * i) for i in range(4))
CARRIES = LANES << 14


def _with(value: Column, use) -> Column:
    """``use`` of the value, which is worked out once."""
    return F.transform(F.array(value), use)[0]


def shingles(text: Column) -> Column:
    """Hashes of the five-word shingles of a text in order; the whole sequence if it has fewer words, none if it has no word."""
    trimmed = F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r"))
    hashed = _with(F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+"), lambda words: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS)))))
    return F.when(trimmed != "", hashed).otherwise(F.array().cast("array<bigint>"))


def _count(window: Column, shift: int) -> Column:
    return F.aggregate(window, F.lit(0).cast("long"), lambda total, x: total + F.shiftrightunsigned(x, shift).bitwiseAND(F.lit(LANES)))


def fingerprint(window: Column) -> Column:
    """60-bit SimHash: a bit is set if it is set in more than half of the shingles."""
    level = (F.lit((1 << 14) - 1) - F.floor(F.size(window) / 2)).cast("long") * F.lit(LANES)
    bits = F.lit(0).cast("long")
    for shift in range(15):
        bits = bits.bitwiseOR(F.shiftleft(F.shiftright((_count(window, shift) + level).bitwiseAND(F.lit(CARRIES)), 14), shift))
    return bits


def _blocks(bits: Column) -> Column:
    return F.posexplode(F.array(*(F.shiftright(bits, BLOCK_BITS * i).bitwiseAND(F.lit(2**BLOCK_BITS - 1)) for i in range(RADIUS + 1)))).alias("block", "value")


def _is_first_block(a: Column, b: Column, block: Column) -> Column:
    """Whether two fingerprints differ in every block before this one, so that a pair that agrees on several is compared once."""
    differ = [F.shiftright(a.bitwiseXOR(b), BLOCK_BITS * i).bitwiseAND(F.lit(2**BLOCK_BITS - 1)) != 0 for i in range(RADIUS)]
    return reduce(lambda so_far, i: so_far & ((block <= i) | differ[i]), range(RADIUS), F.lit(True))


def _with_previous(found: Column) -> Column:
    """Each shingle with the one before it, null for the first."""
    return _with(found, lambda x: F.zip_with(x, F.slice(F.concat(F.array(F.lit(None).cast("long")), x), F.lit(1), F.size(x)),
                                             lambda now, last: F.struct(now.alias("shingle"), last.alias("before"))))


def _starts(matches: Column) -> Column:
    """Places of a document's matches, but for those that only go on with what the match before them began."""
    def goes_on(match: Column, i: Column) -> Column:
        last = F.get(matches, i - 1)
        return (last["place"] == match["place"] - 1) & (last["shingle"] == match["always_before"])

    return F.transform(F.filter(matches, lambda match, i: ~F.coalesce(goes_on(match, i), F.lit(False))), lambda match: match["place"])


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: id, text_key (hash of the text), item, similarity and word (where it begins).

    Similarity is the weight of common shingles over that of all, where a shingle that items of several wordings
    share weighs its part of 1, or the plain share of common shingles if that is greater.  One row per document and item, with the best place.  Items and documents without words match
    nothing; items of fewer than five words match only a document that is just that.  Repeated
    rows give one row, null ids are kept, other columns are ignored, empty tables give no rows.
    """
    items = items.select(F.col(item_col).alias("item"), shingles(F.col(item_text_col)).alias("all")).where(F.size("all") > 0).distinct()
    pairs = items.select("item", F.xxhash64("all").alias("wording"), F.inline(_with_previous(F.col("all"))))
    # What precedes a shingle in every item that has it, if that is always the same.
    same = (F.count("before") == F.count("*")) & (F.min("before") == F.max("before"))
    known = pairs.groupBy("shingle").agg(F.when(same, F.min("before")).alias("always_before"), F.count_distinct("wording").alias("items"))

    key = [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key")]
    places = docs.where(F.col(text_col).isNotNull()).select(*key, F.posexplode(shingles(F.col(text_col))).alias("place", "shingle"))
    matches = places.join(known.select("shingle", "always_before"), "shingle").groupBy("id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("place", "shingle", "always_before"))).alias("matches"))
    starts = matches.select("id", "text_key", _starts(F.col("matches")).alias("starts")).checkpoint()

    weighted = pairs.select("item", "shingle").distinct().join(known, "shingle").groupBy("item").agg(
        F.collect_list(F.struct("shingle", (1 / F.col("items")).alias("weight"))).alias("weights"), F.sum(1 / F.col("items")).alias("weight"))
    marked = items.join(weighted, "item").withColumn("bits", fingerprint(F.col("all")))
    marked = marked.select("item", "weights", "weight", "bits", F.size("all").alias("length"), _blocks(F.col("bits")))
    lengths = items.select(F.size("all").alias("length")).distinct().agg(F.collect_list("length").alias("lengths"))

    match = docs.where(F.col(text_col).isNotNull()).select(*key, F.col(text_col).alias("text"))
    found = match.join(starts.withColumnsRenamed({"id": "_id", "text_key": "_key"}), F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    found = found.select("id", "text_key", "starts", shingles(F.col("text")).alias("all"))
    windows = found.select("id", "text_key", "all", F.explode("starts").alias("word"))
    windows = windows.select("*", F.explode(lengths.scalar()).alias("length")).where(F.col("word") + F.ceil(F.col("length") * similarity) <= F.size("all"))
    windows = windows.select("id", "text_key", "word", "length", F.slice("all", F.col("word") + 1, F.col("length")).alias("window"))
    windows = windows.withColumn("seen", fingerprint(F.col("window")))
    near = windows.select("*", _blocks(F.col("seen"))).join(marked, ["length", "block", "value"])
    near = near.where((F.bit_count(F.col("seen").bitwiseXOR(F.col("bits"))) <= RADIUS) & _is_first_block(F.col("seen"), F.col("bits"), F.col("block")))
    common = F.aggregate(F.filter("weights", lambda x: F.array_contains("window", x["shingle"])), F.lit(0.0), lambda total, x: total + x["weight"])
    shared = F.size(F.array_intersect("window", F.transform("weights", lambda x: x["shingle"])))
    others = F.size(F.array_distinct("window")) - shared
    near = near.withColumn("similarity", F.greatest(common / (F.col("weight") + others), shared / (F.size("weights") + others))).where(F.col("similarity") >= similarity - 1e-9)
    best = near.groupBy("id", "text_key", "item").agg(F.max("similarity").alias("similarity"), F.min_by("word", F.struct(-F.col("similarity"), "word")).alias("word"))
    return best.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaks = find_leaks(docs, items, similarity, id_col, text_col).select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).distinct()
    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
    return whole.join(leaks, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left_anti").select("row.*")


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, so that scores on those items can be trusted."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, items).select("doc_id", "item_id", "similarity", "word")
