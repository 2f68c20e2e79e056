"""The unified prospect model: one graded row per eligible person and assignment.

Plan shape (all joins on `constituent_id`):

    constituent --filter eligible--+
    gift -------> giving summary --+--left joins--> scored people --explode(multiset)--+
    engagement -> engagement sum. -+                                                   |
    external ---> outside summary -+                                                   |
    assignment -----------------------------------------------------------left join---+--> copies --> grade

The summaries are aggregated before joining, so every join is one-to-one
per person except the assignment join, which multiplies rows as the model
defines.  When a person id appears on d eligible rows, each row is paired
with every eligible row of the id for affinity and again for propensity
(d^3 rows per id, times assignments); the pairing is produced by replicating
rows from a small per-id multiset rather than by self-joins, and the copies
are made after the assignment join so the join never sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..operators.assignments import assignment_side, attach_assignments
from ..operators.grading import quantile_groups
from ..operators.scoring import (affiliation_points, combined_score_column, constituent_type_points,
                                eligible_constituents, scored_people)
from ..operators.summaries import KEY

IDENTITY = ("constituent_id", "full_name", "first_name", "last_name", "class_year", "degree_type",
            "constituent_type", "city", "state", "research_rating", "research_rating_amt",
            "nu_affiliation_flag")

# (output name, summary column) pairs, zero-filled when the person has no summary.
GIVING = (("nu_gift_count", "total_gift_count"), ("nu_giving_years", "giving_years"),
          ("nu_lifetime_giving", "lifetime_giving"), ("nu_largest_gift", "largest_gift"),
          ("nu_avg_gift", "avg_gift"), ("nu_most_recent_fy", "most_recent_fy"),
          ("campaign_giving_years", "campaign_giving_years"), ("has_major_gift", "has_major_gift"),
          ("has_leadership_gift", "has_leadership_gift"), ("nu_recent_giver", "recent_giver_flag"))
ENGAGEMENT = (("total_visits", "total_visits"), ("total_engagements", "total_engagements"),
              ("recent_visit_flag", "recent_visit_flag"),
              ("most_recent_engagement_fy", "most_recent_engagement_fy"))
EXTERNAL = (("ext_gift_count", "total_ext_gifts"), ("ext_orgs_count", "total_orgs_supported"),
            ("ext_largest_gift", "largest_ext_gift"), ("higher_ed_gift_count", "higher_ed_gift_count"),
            ("has_nonprofit_affiliation", "has_nonprofit_affiliation"),
            ("ext_recent_giver", "recent_ext_giver_flag"))

UNIFIED_COLUMNS = (IDENTITY
                   + tuple(n for n, _ in GIVING) + tuple(n for n, _ in ENGAGEMENT)
                   + tuple(n for n, _ in EXTERNAL)
                   + ("total_affinity_score", "total_propensity_score", "combined_score",
                      "prospect_grade", "assigned_to", "assignment_status", "prospect_stage",
                      "record_last_updated"))


def _zero_filled(pairs, types: dict) -> list:
    out = []
    for name, src in pairs:
        out.append(F.coalesce(F.col(src), F.lit(0).cast(types[src])).alias(name))
    return out


def ungraded_rows(tables: dict[str, DataFrame], config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unified rows before grading, with `assignment_id` and `score_sum` kept.

    `tables` holds the conformed constituent, gift, engagement,
    external_giving and assignment tables.
    """
    scored = scored_people(tables["constituent"], tables["gift"], tables["engagement"],
                           tables["external_giving"], config)
    return rows_from_scored(scored, tables["assignment"], config,
                            most_copies=most_copies(tables["constituent"], tables["assignment"]))


def most_copies(constituent: DataFrame, assignment: DataFrame) -> int:
    """The most rows that repeated records can make of one pair of person and assignment (two small counts)."""
    people = eligible_constituents(constituent).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    repeats = assignment_side(assignment)
    repeats = repeats.groupBy(*repeats.columns).agg(F.count(F.lit(1)).alias("n"))
    rows, equal = people.agg(F.max("n").alias("n")).unionByName(repeats.agg(F.max("n").alias("n"))).collect()
    return (rows.n or 1) ** 2 * (equal.n or 1)


def replicate(rows: DataFrame, count_col: str, chunk: int, most: int | None = None) -> DataFrame:
    """Repeat each row `count_col` times (the column is dropped; counts below one give no row).

    Copies are split into chunks of at most `chunk`, spread by (person, chunk),
    so a person with very many repeated records does not produce all of
    its copies in one task.  Where no row has more than one chunk (`most`
    gives the largest count, if known), rows are repeated in place, without a shuffle.
    """
    copies = F.col(count_col)
    if most is not None and most <= chunk:
        return (rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies.cast("long"))))
                .drop("_copy", count_col))
    last_chunk = F.ceil(copies / F.lit(chunk)).cast("long") - 1
    rows = (rows.where(copies >= 1)
            .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
            .withColumn(count_col, F.least(F.lit(chunk).cast("long"), copies - F.col("_chunk") * F.lit(chunk)))
            .repartition(KEY, "_chunk")
            .drop("_chunk"))
    return (rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies.cast("long"))))
            .drop("_copy", count_col))


def _own_points(config: ModelConfig):
    """The part of a row's affinity that comes from the person row itself, not its id's summaries."""
    return constituent_type_points(config) + affiliation_points(config)


def rows_from_scored(scored: DataFrame, assignment: DataFrame, config: ModelConfig = DEFAULT_CONFIG,
                     copies_per_task: int = 100_000, most_copies: int | None = None) -> DataFrame:
    """Unified rows before grading from scored eligible people and assignments.

    A row's affinity splits into the id's part (summaries) and its own part
    (person type and affiliation flag).  Each row c of an id with d eligible
    rows is paired with every eligible row a of the id (taking a's own part)
    and, for propensity, again with each of the d rows; so c is repeated
    once per (own part, count m) entry of the id's multiset, m * d times.
    The multiset has at most one entry per possible own-part value, and is
    built from the person table alone.
    """
    own = _own_points(config)
    mix = (scored.select(KEY, own.alias("own"))
           .groupBy(KEY, "own").agg(F.count(F.lit(1)).alias("m"))
           .groupBy(KEY)
           .agg(F.collect_list(F.struct(F.col("own"), F.col("m"))).alias("mix"), F.sum("m").alias("d")))
    types = dict(scored.dtypes)
    base = scored.select(
        *[F.col(c) for c in IDENTITY if c != KEY], KEY,
        *_zero_filled(GIVING, types), *_zero_filled(ENGAGEMENT, types), *_zero_filled(EXTERNAL, types),
        (F.col("total_affinity_score") - own).alias("_id_part"),
        "total_propensity_score", F.col("updated_at").alias("record_last_updated"))
    entries = (base.join(mix, KEY)
               .withColumn("pair", F.explode("mix"))
               .withColumn("total_affinity_score", (F.col("_id_part") + F.col("pair.own")).cast("int"))
               .withColumn("_copies", F.col("pair.m") * F.col("d"))
               .drop("mix", "d", "pair", "_id_part"))
    # Assignments are attached before the copies are made, so the join sees
    # one row per (person row, multiset entry), not d^2 copies of it.
    paired = attach_assignments(entries, assignment, repeats_col="_repeats")
    paired = paired.withColumn("_copies", F.col("_copies") * F.col("_repeats")).drop("_repeats")
    rows = replicate(paired, "_copies", copies_per_task, most_copies)
    return rows.select(
        *IDENTITY, *[n for n, _ in GIVING], *[n for n, _ in ENGAGEMENT], *[n for n, _ in EXTERNAL],
        "total_affinity_score", "total_propensity_score",
        combined_score_column(F.col("total_affinity_score"), F.col("total_propensity_score"))
        .alias("combined_score"),
        "assigned_to", F.col("status").alias("assignment_status"),
        F.col("stage").alias("prospect_stage"), "record_last_updated", "assignment_id", "officer_grade",
        (F.col("total_affinity_score") + F.col("total_propensity_score")).alias("score_sum"))


def graded_rows(tables: dict[str, DataFrame], config: ModelConfig = DEFAULT_CONFIG,
                columns: tuple[str, ...] = ()) -> DataFrame:
    """Unified rows with the quartile grade, still carrying assignment_id and score_sum.

    Grading cuts the lineage with a checkpoint (one eager job), so call this
    once and derive every report from its result.  A single report names the
    `columns` it reads: the others are then neither computed nor stored.
    """
    rows = ungraded_rows(tables, config)
    if columns:
        rows = rows.select(*[c for c in rows.columns if c in columns or c == "score_sum"])
    return quantile_groups(rows, F.col("score_sum"), config.grade_labels)


def unified_columns(graded: DataFrame) -> DataFrame:
    """The 40 published columns of the unified model, in order."""
    return graded.select(*UNIFIED_COLUMNS)


def unified_prospect_model(tables: dict[str, DataFrame], config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 40-column prospect profile (graded)."""
    return unified_columns(graded_rows(tables, config))


def prospect_grade(graded: DataFrame) -> DataFrame:
    """Grade of every unified row with its assignment and score sum."""
    return graded.select(KEY, "assignment_id", F.col("score_sum").cast("int").alias("score_sum"),
                         "prospect_grade")
