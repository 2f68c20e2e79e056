"""Ranked search for the documents that best match given items, by the words they share.

Every task indexes its documents in shards.  A shard has a posting list for each searched term, with a sparse
table that gives the greatest impact within any range of documents at once.  Summed over an item's terms,
these maxima bound the score of every document in an interval.  The most promising interval
comes first; it is split at the document of greatest impact, and the search ends when no interval can
beat the documents found.  The result is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import heappop, heappush
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Terms of the items that are searched for in one pass over the documents.
PASS_TERMS = 200_000
SHARD_DOCUMENTS, SHARD_POSTINGS = 8192, 1_000_000
#: Intervals of so few documents are scored whole.
SCORED_WHOLE = 256
#: ASCII letters and digits and all other characters make up terms; the rest of ASCII separates them.
_TERM_BYTES = bytes(x if chr(x).isalnum() or x >= 0x80 else 0x20 for x in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, A-Z lower-cased."""
    return text.translate(_TERM_BYTES).split()


def term_weight(documents: int, with_term: int) -> int:
    """What a term is worth: the more, the fewer documents have it."""
    return floor(1000 * log((2 * documents + 2) / (2 * with_term + 1)))


class Shard:
    """Posting lists of some documents, numbered in order of their ids, with range maxima of the impacts."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.size, self.starts, self.terms, self.impacts, self.vocabulary = len(starts) - 1, starts, terms, impacts, vocabulary
        places = np.repeat(np.arange(self.size), np.diff(starts))
        keys = terms * np.int64(self.size) + places
        order = np.argsort(keys)
        self.keys = keys[order]
        self.lists = np.searchsorted(self.keys, np.arange(vocabulary + 1) * self.size)
        longest = int(np.diff(self.lists).max(initial=1))
        self.log2 = np.frexp(np.arange(longest + 1))[1] - 1
        # Impact and document in one number, so that a maximum also tells where it is.
        maxima = [impacts[order] * self.size + places[order]]
        for level in range(1, max(longest, 1).bit_length()):
            below, half = maxima[-1], 1 << level - 1
            maxima.append(np.concatenate((np.maximum(below[:-half], below[half:]), below[len(below) - half:])))
        self.maxima = np.stack(maxima)

    def peaks(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The greatest impact, and its document, in each range of postings; 0 where the range is empty."""
        found = np.zeros(len(first), np.int64)
        some = np.flatnonzero(end > first)
        first, end = first[some], end[some]
        level = self.log2[end - first]
        found[some] = np.maximum(self.maxima[level, first], self.maxima[level, end - (1 << level)])
        return found

    def scores(self, worth: np.ndarray, low: int, high: int) -> np.ndarray:
        """Exact scores of the documents from ``low`` up to ``high``."""
        first, end = self.starts[low], self.starts[high]
        sums = np.concatenate(([0], np.cumsum(worth[self.terms[first:end]] * self.impacts[first:end])))
        return np.diff(sums[self.starts[low:high + 1] - first])

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, least: int) -> list[tuple[int, int]]:
        """Score and document of the ``top`` best that score ``least`` or more, best first, then in order."""
        worth = np.zeros(self.vocabulary, np.int64)
        worth[terms] = weights
        best: list[tuple[int, int]] = []
        intervals: list[tuple] = []

        def consider(low: int, high: int, first: np.ndarray, end: np.ndarray) -> None:
            peaks = self.peaks(first, end)
            parts = weights * (peaks // self.size)
            if low < high and (bound := int(parts.sum())) >= least:
                heappush(intervals, (-bound, low, high, first, end, int(peaks[parts.argmax()] % self.size)))

        consider(0, self.size, self.lists[terms], self.lists[terms + 1])
        while intervals and -intervals[0][0] >= least:
            _, low, high, first, end, peak = heappop(intervals)
            whole = high - low <= SCORED_WHOLE
            start = low if whole else peak
            scores = self.scores(worth, start, high if whole else peak + 1)
            good = np.flatnonzero(scores >= least)
            if len(good):
                best = sorted([*best, *zip((-scores[good]).tolist(), (good + start).tolist())])[:top]
                least = -best[-1][0] if len(best) == top else least
            if not whole:
                wanted = terms * np.int64(self.size) + peak
                cut = np.searchsorted(self.keys, wanted)
                after = cut + (self.keys[np.minimum(cut, len(self.keys) - 1)] == wanted)
                consider(low, peak, first, cut)
                consider(peak + 1, high, after, end)
        return [(-score, place) for score, place in best]


def _indexed(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """id, n (terms of the whole text), and the searched terms in it with their counts."""
    size = max(len(vocabulary), 1)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, hits = [], [], []
            for text in batch.column(1).to_pylist():
                words = terms_of(text or b"")
                known = [x for x in map(vocabulary.get, words) if x is not None]
                lengths.append(len(words))
                hits.append(len(known))
                found += known
            keys, counts = np.unique(np.repeat(np.arange(len(hits)), hits) * size + np.array(found, np.int64), return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(len(hits) + 1) * size), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (keys % size, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    ints = T.ArrayType(T.IntegerType())
    schema = T.StructType([rows.schema["id"], T.StructField("n", T.LongType()), T.StructField("terms", ints), T.StructField("counts", ints)])
    return rows.mapInArrow(index, schema).where("n > 0")


def _documents_with(indexed: DataFrame, terms: int) -> list[int]:
    """For each searched term the number of documents that have it."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])

    counts = dict(indexed.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return [counts.get(i, 0) for i in range(terms)]


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in shards of bounded size, each in order of the ids."""
    kept, rows, postings = [], 0, 0
    for batch in batches:
        for start in range(0, len(batch), 1024):
            part = batch.slice(start, 1024)
            kept.append(part)
            rows, postings = rows + len(part), postings + len(part.column("terms").flatten())
            if rows >= SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                yield pa.Table.from_batches(kept)
                kept, rows, postings = [], 0, 0
    if kept:
        yield pa.Table.from_batches(kept)


def _search_pass(docs: DataFrame, items: list[tuple[object, Counter]], item_type: T.DataType, top: int, id_col: str, text_col: str) -> DataFrame:
    """number (of the item in this pass), item_id, rank, doc_id and score of each item's best documents."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    indexed = _indexed(docs, vocabulary, id_col, text_col).checkpoint()
    documents, length = indexed.agg(F.count("*"), F.sum("n")).first()
    length, weight = length or 1, [term_weight(documents, x) for x in _documents_with(indexed, len(vocabulary))]
    queries = []
    for _, terms in items:
        numbers = np.array([vocabulary[x] for x in terms], np.int64)
        queries.append((numbers, np.array([weight[i] * n for i, n in zip(numbers.tolist(), terms.values())], np.int64)))
    names = [name for name, _ in items]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        for table in _shards(batches):
            table = table.take(pa.compute.sort_indices(table["id"], null_placement="at_start")).combine_chunks()
            ids, lists = table["id"].to_pylist(), table["terms"].combine_chunks()
            starts = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()))).astype(np.int64)
            counts = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            norm = 75 + 25 * table["n"].to_numpy() * documents // length
            impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(norm, np.diff(starts)))
            shard = Shard(starts, lists.flatten().to_numpy().astype(np.int64), impacts, len(vocabulary))
            for i, (terms, weights) in enumerate(queries):
                least = best[i][-1][0] if len(best[i]) == top else 1
                found = [(score, ids[place]) for score, place in shard.search(terms, weights, top, least)]
                best[i] = sorted([*best[i], *found], key=lambda x: (-x[0], x[1] is not None, x[1]))[:top]
        rows = [(i, names[i], doc, score) for i, found in enumerate(best) for score, doc in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*rows), arrow)], schema=arrow)

    schema = T.StructType([T.StructField("number", T.LongType()), T.StructField("item_id", item_type), T.StructField("doc_id", indexed.schema["id"].dataType),
                           T.StructField("score", T.LongType())])
    arrow = to_arrow_schema(schema)
    found = indexed.mapInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score").checkpoint()


def _passes(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """The items with their terms, in groups of about PASS_TERMS terms."""
    group, size = [], 0
    for name, text in items.toLocalIterator():
        terms = Counter(terms_of(text))
        group.append((name, terms))
        size += len(terms)
        if size >= PASS_TERMS:
            yield group
            group, size = [], 0
    yield group


def best_documents(docs: DataFrame, items: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents of highest score for each item: item_id, rank, doc_id, score.

    A document scores for each term of the item that it has, more for rare terms and for repeats, less if it is long;
    a term that the item repeats counts each time.  Equal scores are ranked by id, null first.

    Items without terms, null ones too, give no rows.  An item that is listed repeatedly with one text counts
    once; texts that share an id are ranked apart.  Repeated documents have a rank each.  Other columns are ignored.
    """
    wanted = items.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("binary").alias("text")).where("text is not null").distinct()
    found = [_search_pass(docs, group, items.schema[item_col].dataType, top, id_col, text_col) for group in _passes(wanted)]
    return reduce(DataFrame.unionByName, found)


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item the 20 documents closest in wording, to review what a model may have seen of it."""
    return best_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
