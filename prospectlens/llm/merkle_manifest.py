"""A Merkle manifest of a dataset: one root that vouches for every row, and a proof for each.

Rows are the leaves of one tree for each source, and the sources' roots form a last tree.
Trees are cut into superblocks of 256 neighbouring leaves.  The nodes above superblocks are
few; they are worked out first, level by level.  Then each superblock meets the outer nodes
that its proofs need in one cogrouped step, which reduces its leaves, joins the proofs and folds
them up to the root.  No tree, however large its source, is ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAMILY = 16
BLOCK_LEVELS = 2
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each written as its bytes' number, a colon and the value; a null is a hyphen."""
    texts = [x.cast("string") for x in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Adds place, counted from 0 within each tree by ``order``, and width, the tree's number of rows.

    Rows are sorted in ranges and counted range by range, so a large tree lies in many tasks.
    The stored order stays the same if a task is run again.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("range", F.shiftright("row", 33))
    runs = ordered.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    runs = runs.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("width"))
    return ordered.join(runs, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def _reduced(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each tree's root (tree, node), and the way up from each node: tree, place, way.

    ``nodes`` has tree, place, width and node.  A way lists, level by level, the siblings to the left and to the
    right of the node or its ancestor, as joined hex digests.  A tree of one node has an empty way.
    """
    level, families = nodes.select("tree", "place", "width", "node").checkpoint(), []
    widest = level.agg(F.max("width")).first()[0] or 1
    while widest > 1:
        # A lone node is its tree's root; every other family is hashed, even one of a single node.
        members = F.sort_array(F.collect_list(F.struct("place", "node")))
        family = level.groupBy("tree", F.floor(F.col("place") / FAMILY).alias("above")).agg(F.first("width").alias("width"), members.alias("members"))
        family = family.checkpoint()
        families.append(family.where("width > 1").select("tree", "above", "members"))
        joined = F.concat_ws("", "members.node")
        level = family.select("tree", F.col("above").alias("place"), F.ceil(F.col("width") / FAMILY).alias("width"),
                              F.when(F.col("width") > 1, F.sha2(joined, 256)).otherwise(joined).alias("node"))
        widest = -(-widest // FAMILY)
    ways = nodes.select("tree", "place", F.array().cast("array<struct<left:string,right:string>>").alias("way"))
    for height, family in enumerate(families):
        at = F.floor(F.col("place") / FAMILY ** height)
        side = lambda keep: F.concat_ws("", F.transform(F.filter("members", keep), lambda x: x["node"]))
        step = F.struct(side(lambda x: x["place"] < F.col("at")).alias("left"), side(lambda x: x["place"] > F.col("at")).alias("right"))
        ways = ways.withColumns({"at": at, "above": F.floor(at / FAMILY)}).join(family, ["tree", "above"], "left")
        ways = ways.select("tree", "place", F.when(F.col("members").isNull(), F.col("way")).otherwise(F.concat("way", F.array(step))).alias("way"))
    return level.select("tree", "node"), ways


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(leaves: list[str], width: int) -> Iterator[list[str]]:
    """The levels below a superblock's top node and that node, for a tree of ``width`` leaves."""
    for _ in range(BLOCK_LEVELS):
        if width == 1:
            break
        yield leaves
        leaves = [digest("".join(leaves[i:i + FAMILY])) for i in range(0, len(leaves), FAMILY)]
        width = -(-width // FAMILY)
    yield leaves


def _top_node(key: tuple, leaves: pd.DataFrame) -> pd.DataFrame:
    width = int(leaves["width"].iloc[0])
    *_, (top,) = _levels(leaves.sort_values("place")["leaf"].tolist(), width)
    return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "width": [-(-width // FAMILY ** BLOCK_LEVELS)], "node": [top]})


def _proven(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Reduces one superblock, joins each leaf's proof and folds the leaf as received up to the root."""
    leaves = leaves.sort_values("place", ignore_index=True)
    subroot, root, way = outer["subroot"].iloc[0], outer["root"].iloc[0], outer["way"].iloc[0]
    *levels, _ = _levels(leaves["leaf"].tolist(), int(leaves["width"].iloc[0]))
    outside = "".join(x["left"] + x["right"] for x in way)
    known: dict[str, str] = {}

    def up_from_block(node: str) -> str:
        if node not in known:
            top = node
            for step in way:
                top = digest(step["left"] + top + step["right"])
            known[node] = top
        return known[node]

    proofs, folded = [], []
    for i, node in enumerate(leaves["received"]):
        siblings = []
        for level in levels:
            first = i - i % FAMILY
            left, right = "".join(level[first:i]), "".join(level[i + 1:first + FAMILY])
            siblings += left, right
            node, i = digest(left + node + right), i // FAMILY
        proofs.append(digest("".join(siblings) + outside))
        folded.append(up_from_block(node))
    return pd.DataFrame({"id": leaves["id"], "leaf": leaves["leaf"], "subroot": subroot, "root": root, "proof_sha256": proofs, "folded_root": folded})


def check_rows(rows: DataFrame, received: dict[str, Column] | None = None, fields: Sequence[str] = FIELDS, id_col: str = "doc_id",
               source_col: str = "source") -> DataFrame:
    """Each row's place in the manifest, and whether the row as received still belongs to it.

    ``received`` gives the values that arrived for some of the ``fields``, as expressions over the recorded
    row; other fields arrived unchanged.  Returns the id, leaf, subroot (of the row's source), root, proof_sha256 (digest of
    the siblings from the leaf to the root), folded_root (from the received row and the recorded siblings) and verified.

    Leaves are ordered by id, null first, then by digest, so repeated rows and ids have a place each.
    Rows without a source form a source of their own, the first.  Other columns are ignored; an empty table gives no rows.
    """
    current = [(received or {}).get(name, F.col(name)) for name in fields]
    # A name in front of each source keeps the order and tells a missing one from an empty one.
    tree = F.coalesce(F.concat(F.lit("1"), F.col(source_col).cast("string")), F.lit("0"))
    leaves = rows.select(F.col(id_col).alias("id"), tree.alias("tree"), row_digest([F.col(x) for x in fields]).alias("leaf"),
                         row_digest(current).alias("received")).checkpoint()
    blocks = _placed(leaves, "id", "leaf").withColumn("block", F.floor(F.col("place") / FAMILY ** BLOCK_LEVELS))
    nodes = blocks.groupBy("tree", "block").applyInPandas(_top_node, "tree string, place long, width long, node string").checkpoint()
    subroots, ways = _reduced(nodes)
    sources = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"), "source")
    roots, source_ways = _reduced(sources)
    above = sources.join(source_ways, ["tree", "place"]).join(roots.select("tree", F.col("node").alias("root")), "tree")
    above = above.select(F.col("source").alias("tree"), F.col("node").alias("subroot"), "root", F.col("way").alias("last"))
    outer = ways.join(above, "tree").select("tree", F.col("place").alias("block"), "subroot", "root", F.concat("way", "last").alias("way"))
    texts = [T.StructField(name, T.StringType()) for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
    schema = T.StructType([leaves.schema["id"], *texts])
    proven = blocks.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(_proven, schema)
    return proven.select(F.col("id").alias(id_col), *(x.name for x in texts), (F.col("folded_root") == F.col("root")).alias("verified"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents against a copy in which a fifth of the texts, chosen by id, came in lower case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(changed, F.translate("text", upper, lower)).otherwise(F.col("text"))
    return check_rows(spark.read.parquet(f"{data_dir}/documents.parquet"), {"text": text})
