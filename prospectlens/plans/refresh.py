"""Keep a stored prospect model up to date, delivery by delivery.

A store holds the deliveries as they came (`deliveries/<table>/<name>`), the scored people
(`scored`) and the graded model (`model`).  A delivery scores again only the people it has rows of;
everybody's grade is shared out anew, as grades depend on all scores.

Each part is replaced as a whole, and each step starts from stored deliveries.  So applying a delivery twice
changes nothing, and after a stop part way applying it again leaves one complete model.  Do so before the next
delivery, which scores only its own people.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..operators.grading import quantile_groups
from ..operators.scoring import scored_people
from ..operators.spread import rows_of
from ..operators.summaries import KEY
from ..sources.tables import list_subtables, read_table, store_and_read, table_exists
from . import model


def _ids(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [rows.select(KEY).distinct() for rows in tables.values()]).distinct()


def delivered(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """All rows of one table that have been delivered so far."""
    return reduce(DataFrame.unionByName, [read_table(spark, path) for path in list_subtables(spark, f"{store_dir}/deliveries/{table}")])


def apply_delivery(spark: SparkSession, store_dir: str, delivery: dict[str, DataFrame], name: str,
                   config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add a delivery of the five tables to the store and return the stored model, with a column `touched`.

    `touched` tells whether the person has a row in this delivery.  `name` tells deliveries apart: one that is sent again
    under its name takes the place of the first, and people who were only in that one are scored again too.
    """
    root = store_dir.rstrip("/")
    place = {table: f"{root}/deliveries/{table}/{name}" for table in delivery}
    # People of a delivery are noted before its rows are replaced, so a rerun still knows whom an earlier version held.
    noted = f"{root}/touched/{name}"
    ids = _ids(delivery)
    before = read_table(spark, noted) if table_exists(spark, noted) else ids.limit(0)
    touched = store_and_read(before.union(ids).distinct(), noted)
    current = {table: store_and_read(rows, place[table]) for table, rows in delivery.items()}
    tables = {table: delivered(spark, root, table) for table in delivery}

    scored_path = f"{root}/scored"
    first = not table_exists(spark, scored_path)
    chosen = tables if first else {table: rows_of(rows, touched, KEY) for table, rows in tables.items()}
    scored = scored_people(chosen["constituent"], chosen["gift"], chosen["engagement"], chosen["external_giving"], config)
    if not first:
        scored = read_table(spark, scored_path).join(touched, KEY, "left_anti").unionByName(scored)
    scored = store_and_read(scored, scored_path)

    rows = model.rows_from_scored(scored, tables["assignment"], config,
                                  most_copies=model.most_copies(tables["constituent"], tables["assignment"]))
    graded = model.unified_columns(quantile_groups(rows, F.col("score_sum"), config.grade_labels))
    marks = _ids(current).withColumn("touched", F.lit(True))
    marked = graded.join(marks, KEY, "left").withColumn("touched", F.coalesce("touched", F.lit(False)))
    return store_and_read(marked, f"{root}/model")
