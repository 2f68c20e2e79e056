"""Exact search for the vectors with the highest inner products, over a pivot-distance index.

Vectors get one more component that gives them all the same length; the highest
inner product with a query is then the least distance to it.  Each vector is
keyed by its nearest pivot and its distance to it, and each pivot's vectors are
cut into annuli of that distance.  A query first searches one annulus near it,
which bounds the distance of its k-th best match; by the triangle inequality only
annuli within that bound of the query's own pivot distance can hold better ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ANNULUS_ROWS = 4096
QUERIES_AT_ONCE = 4096
STEP = 256


def _scaled_vectors(vectors: DataFrame, is_query: Column, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """id, is_query, vector (float64 bytes of whole numbers) and norm2 of the rows that take part."""
    def scaled(batches):
        for batch in batches:
            rows, values, norms = [], [], []
            for row, vector in enumerate(batch.column(2).to_pylist()):
                if vector and None not in vector and np.isfinite(found := np.floor(scale * np.array(vector))).all():
                    rows.append(row)
                    values.append(found.tobytes())
                    norms.append(float(found @ found))
            kept = batch.take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), pa.array(values, pa.binary()), pa.array(norms, pa.float64())],
                                             names=["id", "is_query", "vector", "norm2"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.mapInArrow(scaled, "id long, is_query boolean, vector binary, norm2 double")


def _matrix(vectors) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)


def _search(queries: pd.DataFrame, rows: pd.DataFrame, longest: float, k: int) -> pd.DataFrame:
    """The k best rows of one annulus for each query, nearest slices first, stopping by the distance bound."""
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query": [], "id": [], "score": []})
    rows = rows.sort_values(["distance", "id"])
    ids, distance, data = rows["id"].to_numpy(), rows["distance"].to_numpy(), _matrix(rows["vector"].tolist())
    asked, own, bound = _matrix(queries["vector"].tolist()), queries["distance"].to_numpy(), queries["bound"].to_numpy().copy()
    norm2 = (asked * asked).sum(1)
    best_score, best_id = np.full((len(asked), k), -np.inf), np.full((len(asked), k), np.iinfo(np.int64).max)
    slices = [(at, min(at + STEP, len(ids))) for at in range(0, len(ids), STEP)]
    gap = np.stack([np.maximum(0, np.maximum(distance[a] - own, own - distance[b - 1])) for a, b in slices], 1)
    order = np.argsort(gap, axis=1, kind="stable")
    for turn in range(len(slices)):
        chosen = order[:, turn]
        open_ = gap[np.arange(len(asked)), chosen] <= bound + 1e-6 * (1 + longest)
        for number in np.unique(chosen[open_]):
            who, (a, b) = np.flatnonzero(open_ & (chosen == number)), slices[number]
            scores = np.concatenate((best_score[who], asked[who] @ data[a:b].T), 1)
            names = np.concatenate((best_id[who], np.broadcast_to(ids[a:b], (len(who), b - a))), 1)
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best_score[who], best_id[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
            least = norm2[who] + longest**2 - 2 * best_score[who, -1]
            bound[who] = np.minimum(bound[who], np.sqrt(np.maximum(0, least)))
    found = np.isfinite(best_score)
    return pd.DataFrame({"query": np.repeat(queries["query"].to_numpy(), found.sum(1)), "id": best_id[found], "score": best_score[found].astype(np.int64)})


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = 32,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows: query_id, rank, id, score.

    Components are scaled and rounded down first, so scores are whole numbers (exact below 2**53); ties go to the smaller
    id.  Rows whose vector is null, empty or holds a null or non-finite component, and vectors of another length
    than most, take no part.  A row never matches itself, but may match a copy of itself.  Fewer rows than ``k``
    are all returned; an empty table gives no rows.  ``pivots`` vectors are drawn for the index; every row is indexed.
    """
    rows = _scaled_vectors(vectors, is_query, scale, id_col, vector_col).checkpoint()
    usual = rows.agg(F.mode(F.octet_length("vector"), True).alias("width")).first()["width"]
    rows = rows.where(F.octet_length("vector") == F.lit(usual))
    longest = float(np.sqrt(rows.agg(F.max("norm2")).first()[0] or 0.0))
    drawn = [x["vector"] for x in rows.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(20 * pivots).distinct().limit(pivots).collect()]
    middle = _matrix(drawn) if drawn else np.zeros((1, 1))
    middle = np.column_stack((middle, np.sqrt(np.maximum(0, longest**2 - (middle**2).sum(1)))))

    def to_pivots(batches, every: bool):
        for batch in batches:
            if not len(batch):
                continue
            data = _matrix(batch.column("vector").to_pylist())
            last = np.zeros(len(data)) if every else np.sqrt(np.maximum(0, longest**2 - (data**2).sum(1)))
            data = np.column_stack((data, last))
            far = np.sqrt(np.maximum(0, (data**2).sum(1)[:, None] + (middle**2).sum(1) - 2 * data @ middle.T))
            row, cell = np.indices(far.shape).reshape(2, -1) if every else (np.arange(len(far)), far.argmin(1))
            kept = (batch.select(["query", "norm2"]) if every else batch).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(cell, pa.int32()), pa.array(far[row, cell])],
                                             names=[*kept.schema.names, "cell", "distance"])

    # Of equal vectors only the k + 1 smallest ids can be among the best of any query.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = rows.select("id", "vector").withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    keyed = few.mapInArrow(lambda x: to_pivots(x, False), "id long, vector binary, cell int, distance double").checkpoint()
    cells = keyed.groupBy("cell").agg(F.count("*").alias("n")).checkpoint()
    # As many cuts as the largest cell needs; a smaller one takes some of them, evenly.
    steps = max(1, -(-(cells.agg(F.max("n")).first()[0] or 0) // ANNULUS_ROWS))
    cuts = keyed.groupBy("cell").agg(F.percentile_approx("distance", [i / steps for i in range(1, steps + 1)], max(10_000, 10 * steps)).alias("all"))
    rings = F.ceil(F.col("n") / F.lit(ANNULUS_ROWS)).cast("int")
    chosen = F.transform(F.sequence(F.lit(1), rings), lambda i: F.element_at("all", F.ceil(i * F.lit(steps) / rings).cast("int")))
    cuts = cuts.join(cells, "cell").select("cell", F.array_distinct(F.slice(chosen, 1, rings - 1)).alias("cuts"))
    annuli = keyed.join(cuts, "cell").withColumn("annulus", F.size(F.filter("cuts", lambda x: x < F.col("distance")))).drop("cuts")
    shape = annuli.groupBy("cell", "annulus").agg(F.min("distance").alias("low"), F.max("distance").alias("high"))
    shape = shape.groupBy("cell").agg(F.collect_list(F.struct("annulus", "low", "high")).alias("rings"))

    # A query is a number with one distance per pivot; its vector joins it only where an annulus is searched.
    queries = rows.where("is_query").select("vector", "norm2").distinct().withColumn("query", F.monotonically_increasing_id()).checkpoint()
    groups = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    asked = queries.mapInArrow(lambda x: to_pivots(x, True), "query long, norm2 double, cell int, distance double").join(shape, "cell").checkpoint()
    spread = annuli.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def gap(ring: Column) -> Column:
        return F.greatest(F.lit(0.0), ring["low"] - F.col("distance"), F.col("distance") - ring["high"])

    def search(pairs: DataFrame) -> DataFrame:
        """The k + 1 best rows of each query among the annuli paired with it."""
        keys = ["cell", "annulus", "part"]
        pairs = pairs.join(queries.select("query", "vector"), "query").withColumn("part", F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int"))
        found = pairs.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInPandas(
            lambda x, y: _search(x, y, longest, k + 1), "query long, id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)

    nearest = F.array_min(F.transform("rings", lambda x: F.struct(gap(x).alias("gap"), "distance", "cell", x["annulus"].alias("annulus"))))
    near = asked.groupBy("query").agg(F.min(nearest).alias("x")).select("query", "x.cell", "x.annulus", "x.distance")
    first = search(near.withColumn("bound", F.lit(float("inf")))).where(F.col("rank") == k + 1)
    width = F.lit(longest**2) - 2 * F.col("score")
    bounded = asked.join(first.select("query", width.alias("width")), "query", "left")
    # A first annulus of too few rows gives no bound.
    bound = F.when(F.col("width").isNotNull(), F.sqrt(F.greatest(F.lit(0.0), F.col("width") + F.col("norm2")))).otherwise(F.lit(float("inf")))
    bounded = bounded.withColumn("bound", bound)
    within = F.filter("rings", lambda x: gap(x) <= F.col("bound") + 1e-6 * (1 + longest))
    best = search(bounded.select("query", "cell", "distance", "bound", F.explode(within["annulus"]).alias("annulus")))
    best = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "id"))).alias("best"))

    # Drop the query's own row from its vector's matches, then keep k.
    mine = F.struct((-F.col("norm2").cast("long")).alias("low"), F.col("id"))
    own = F.array_position("best", mine)
    others = F.filter("best", lambda x, i: (own == 0) | (i + 1 != own))
    answers = rows.where("is_query").join(best.join(queries.select("query", "vector"), "query"), "vector")
    answers = answers.select(F.col("id").alias("query_id"), F.posexplode(F.slice(others, 1, k)))
    return answers.select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias(id_col), (-F.col("col.low")).alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest embeddings of every fiftieth vector, to judge clusters and mislabelled items by eye."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)
