"""Token counts of whole texts under a byte-level BPE vocabulary.

Only the number of tokens is worked out, never their ids: each piece of text
starts as one symbol per byte, and every merge takes one symbol away, so the
count is the initial symbols minus the merges.  Merges are found with a heap of
adjacent pairs by rank over a linked list of symbols, which keeps a piece of n
bytes at n log n steps even where a text has no spaces at all.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prospectlens.llm.word_cache import WordCache

#: How byte-level vocabularies split a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A space before a visible character always starts a piece, so a text can be cut there.
WORD_STARTS = re.compile(r" (?=\S)")
LONGEST_KEPT_WORD = 64


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [value for value in range(256) if value not in shown]
    letters = {value: chr(value) for value in shown} | {value: chr(256 + i) for i, value in enumerate(hidden)}
    return [letters[value] for value in range(256)]


class BytePairCounter:
    """Counts the tokens of texts by the merges of one vocabulary file (tokenizers' JSON form)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        symbols: dict[str, int] = {}
        number = lambda name: symbols.setdefault(name, len(symbols))
        self.first = [number(letter) for letter in byte_letters()]
        self.rank: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for pair in content["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[number(left), number(right)] = len(self.merged)
            self.merged.append(number(left + right))
        special = sorted((x["content"] for x in content["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.words = WordCache(lambda words: [self.count_word(" " + word) for word in words])

    def merges(self, piece: bytes) -> int:
        """How many merges the piece allows, always taking the lowest rank, leftmost first."""
        rank, merged = self.rank, self.merged
        symbol = [self.first[value] for value in piece]
        end = len(symbol)
        following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(found, i) for i, pair in enumerate(zip(symbol, symbol[1:])) if (found := rank.get(pair)) is not None]
        heapify(heap)
        done = 0
        while heap:
            lowest, left = heappop(heap)
            right = following[left]
            if right >= end or rank.get((symbol[left], symbol[right])) != lowest:
                continue  # one of the two has been merged since
            done += 1
            symbol[left], symbol[right] = merged[lowest], -1
            following[left] = after = following[right]
            if after < end:
                previous[after] = left
                if (found := rank.get((symbol[left], symbol[after]))) is not None:
                    heappush(heap, (found, left))
            before = previous[left]
            if before >= 0 and (found := rank.get((symbol[before], symbol[left]))) is not None:
                heappush(heap, (found, before))
        return done

    def count_word(self, word: str) -> int:
        return sum(len(piece) - self.merges(piece) for piece in (x.encode() for x in PIECES.findall(word)))

    def count(self, text: str) -> int:
        """Tokens of the whole text; a special token's string counts as one."""
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            first, *words = WORD_STARTS.split(part)
            total += self.count_word(first)
            if len(part) > LONGEST_KEPT_WORD * len(words):
                total += sum(self.count_word(" " + word) for word in words if len(word) > LONGEST_KEPT_WORD)
                words = [word for word in words if len(word) <= LONGEST_KEPT_WORD]
            total += sum(self.words.values(words))
        return total


@lru_cache(maxsize=2)
def _counter(path: str) -> BytePairCounter:
    return BytePairCounter(path)  # kept by the Python worker from task to task


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of each document: id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    A null text counts as empty: no bytes, no tokens.  Repeated rows and null ids give a row each;
    other columns of ``docs`` are ignored, an empty table gives no rows.
    """
    def count_batches(batches):
        counter = _counter(tokenizer_path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(map(counter.count, texts), pa.int64())],
                                             names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    schema = T.StructType([rows.schema["id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    counted = rows.mapInArrow(count_batches, schema)
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, to budget training runs and find texts beyond a model's window."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"))
