"""What a gift officer should know before a visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..operators.scoring import best_combined_scores, eligible_constituents
from ..operators.spread import rows_of
from ..operators.summaries import KEY, giving_summary, hard_credit
from ..sources.tables import replace_table, table_exists

GIFT_FIELDS = ("gift_date", "gift_id", "gift_amount", "fund_name")
CONTACT_FIELDS = ("engagement_date", "engagement_id", "engagement_type", "staff_name", "notes")

#: The column that names the folders; the officer's exact name stays in the files.
FOLDER = "officer_folder"


def latest_entries(rows: DataFrame, fields: tuple[str, ...], name: str, most: int = 5) -> DataFrame:
    """Per person, a list of the `most` latest different entries, sorted descending by `fields` from left to right.

    Repeats are dropped on (person, entry), and each task keeps only the first entries of a person before the
    shuffle by person, so somebody with very many entries never gathers in one task.
    """
    place = F.row_number().over(Window.partitionBy(KEY).orderBy(*[F.desc_nulls_last(x) for x in fields]))
    first = rows.select(KEY, *fields).distinct().withColumn("_place", place).where(F.col("_place") <= most)
    entries = F.sort_array(F.collect_list(F.struct("_place", F.struct(*fields).alias("entry"))))
    return first.groupBy(KEY).agg(entries.alias("_entries")).select(KEY, F.col("_entries.entry").alias(name))


def visit_briefings(tables: dict[str, DataFrame], config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One briefing per officer and eligible person actively assigned to them: name, score, giving, last gifts and contacts.

    The name comes from the person's latest record.  People without gifts or contacts have empty lists.
    """
    assignment = tables["assignment"]
    pairs = (assignment.where((F.col("status") == "Active") & F.col("assigned_to").isNotNull()).select("assigned_to", KEY).distinct())
    people = pairs.select(KEY).distinct()
    constituent, gift, engagement, external = (
        rows_of(tables[x], people, KEY) for x in ("constituent", "gift", "engagement", "external_giving"))
    names = (eligible_constituents(constituent).groupBy(KEY).agg(F.max(F.struct("updated_at", "full_name")).alias("latest"))
             .select(KEY, F.col("latest.full_name").alias("full_name")))
    gifts = latest_entries(hard_credit(gift), GIFT_FIELDS, "last_gifts")
    contacts = latest_entries(engagement, CONTACT_FIELDS, "last_contacts")
    about = (names.join(best_combined_scores(constituent, gift, engagement, external, config), KEY)
             .join(giving_summary(gift, config).select(KEY, "lifetime_giving"), KEY, "left")
             .join(gifts, KEY, "left").join(contacts, KEY, "left"))
    listed = lambda name: F.coalesce(name, F.array().cast(about.schema[name].dataType)).alias(name)
    return (pairs.join(about, KEY)
            .select("assigned_to", KEY, "full_name", "combined_score",
                    F.coalesce("lifetime_giving", F.lit(0)).cast("decimal(25,2)").alias("lifetime_giving"),
                    listed("last_gifts"), listed("last_contacts")))


def store_briefings(briefings: DataFrame, path: str) -> DataFrame:
    """Store the briefings in one folder per officer, and return them as stored."""
    placed = briefings.withColumn(FOLDER, F.col("assigned_to")).hint("rebalance", FOLDER)
    replace_table(placed, path, [FOLDER])
    return read_briefings(briefings.sparkSession, path, briefings)


def read_briefings(spark: SparkSession, path: str, like: DataFrame, officer: str | None = None) -> DataFrame:
    """The stored briefings, of all officers or of one; of one, only that officer's files are opened.

    `like` is a frame with the columns of the briefings, so that a store without any can be read.
    """
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no stored briefings at {path}")
    rows = spark.read.schema(like.withColumn(FOLDER, F.lit("")).schema).parquet(path)
    if officer is not None:
        rows = rows.where(F.col(FOLDER).eqNullSafe(officer or None)).where(F.col("assigned_to") == officer)
    return rows.drop(FOLDER)
