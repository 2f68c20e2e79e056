"""People on file under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import linked_groups, with_least
from .summaries import KEY


def _comparable(column: str) -> Column:
    """Text without surrounding spaces and in lower case; NULL when blank."""
    return F.nullif(F.lower(F.trim(F.col(column).cast("string"))), F.lit(""))


def person_id_map(constituent: DataFrame, shared: tuple[str, ...] = ("primary_email", "class_year", "city")) -> DataFrame:
    """The surviving id of every person id: the smallest among the ids of the same person.

    Two ids are one person if they agree in first and last name and in one of
    the `shared` columns; matches carry on from id to id.  Ids that share a name and a value
    are each linked to the smallest of them, never in pairs, so a common
    name in a large city costs one link a person.
    """
    traits = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), _comparable(c).alias("value")) for c in shared]))
    people = constituent.select(KEY, _comparable("first_name").alias("first"), _comparable("last_name").alias("last"),
                                traits.alias("trait")).select(KEY, "first", "last", "trait.*")
    people = people.where(F.col("first").isNotNull() & F.col("last").isNotNull() & F.col("value").isNotNull()).distinct()
    links = with_least(people, ["first", "last", "kind", "value"], KEY).select(F.col(KEY).alias("a"), F.col("least").alias("b"))
    groups = linked_groups(links)
    ids = constituent.select(KEY).distinct()
    return (ids.join(groups.withColumnRenamed("item", KEY), KEY, "left")
            .select(KEY, F.coalesce("root", KEY).alias("surviving_id")))
