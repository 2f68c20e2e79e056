"""Training sequences of power-of-two length, each from a single document.

A document of n tokens is cut along the binary digits of n: as many pieces of
the greatest length as fit, then one piece for each further binary digit that is
set.  Every piece is a sequence of its own, so attention never crosses documents
and nothing is padded; sequences of one length form a bucket, from which batches
are drawn.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prospectlens.llm.word_cache import WordCache

MAX_LENGTH = 4096
TEXTS_AT_ONCE = 128


def piece_lengths(tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Lengths of the pieces of a document, longest first; ``max_length`` is a power of two."""
    full, rest = divmod(tokens, max_length)
    return [max_length] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordCache:
    """Token ids of words as little-endian 32-bit values, kept by the Python worker from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    model = tokenizer.model

    def encode(words: list[bytes]):
        # Normalising and splitting leave a word of lower-case ASCII letters as it is; they take most of the time.
        plain = [word.isalpha() and word.islower() for word in words]
        others = iter(tokenizer.encode_batch_fast([word.decode("utf-8", "replace") for word, x in zip(words, plain) if not x], add_special_tokens=False))
        ids = ([x.id for x in model.tokenize(word.decode())] if x else next(others).ids for word, x in zip(words, plain))
        return (struct.pack(f"<{len(x)}I", *x) for x in ids)

    return WordCache(encode)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, max_length: int = MAX_LENGTH,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document into sequences whose lengths are powers of two, at most ``max_length``.

    ``tokenizer_path`` names a vocabulary that drops white space, so words are encoded one by one
    and frequent words only once.  Each document ends with ``end_id``; a null or empty text is that id
    alone.  One row per sequence: id, start (ids of the document before it), length, doc_tokens,
    sequence_id, offset (0: the sequence starts with it) and tokens (little-endian unsigned 32-bit ids).
    Repeated rows and null ids are packed like any other row; other columns are ignored.
    """
    if max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches):
        words_to_ids = _word_ids(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                source, start, length, total, tokens = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    ids = b"".join([*words_to_ids.values(text.split()), end])
                    begin = 0
                    for size in piece_lengths(len(ids) // 4, max_length):
                        source.append(row)
                        start.append(begin)
                        length.append(size)
                        total.append(len(ids) // 4)
                        tokens.append(ids[4 * begin:4 * (begin + size)])
                        begin += size
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(source, pa.int32())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(total, pa.int64()), pa.array(tokens, pa.binary())], names=schema.names)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    schema = T.StructType([rows.schema["id"], *(T.StructField(x, T.LongType()) for x in ("start", "length", "doc_tokens")),
                           T.StructField("tokens", T.BinaryType())])
    return rows.mapInArrow(cut, schema).select(
        F.col("id").alias(id_col), "start", "length", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"), "tokens")


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Store packed sequences with one folder for each length, without moving rows between tasks."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies among the training sequences, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
