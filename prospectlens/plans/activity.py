"""Giving, engagement and outside-giving reports read straight from the raw tables.

None of these applies eligibility: they describe what was recorded.  Each is
one filtered aggregation; filters on stored columns reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..functions.rounding import percentage, rounded_quotient
from ..operators.scoring import eligibility
from ..operators.summaries import KEY, distinct_count, grouped_with_distinct, hard_credit


def giving_trend(gift: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hard-credit giving per fiscal year over the campaign reporting window.

    Rows are reduced per (year, donor) first - which also counts donors -
    and distinct gift ids are counted as (year, gift) groups; a year holding
    most of the rows is spread over many tasks by the second key.
    """
    fy = F.col("fiscal_year")
    amount = F.col("gift_amount")
    level = F.col("gift_level")
    rows = hard_credit(gift).where(fy.between(config.trend_first_fy, config.trend_last_fy))
    per_donor = rows.groupBy("fiscal_year", KEY).agg(
        F.sum(amount).alias("_sum"), F.count(amount).alias("_n"), F.max(amount).alias("_max"),
        F.sum(F.when(level == config.major_level, amount).otherwise(F.lit(0))).alias("_major"),
        F.sum(F.when(level == config.leadership_level, amount).otherwise(F.lit(0))).alias("_leadership"))
    per_year = per_donor.groupBy("fiscal_year").agg(
        F.count(F.col(KEY)).alias("unique_donors"),
        F.sum("_sum").cast("decimal(25,2)").alias("total_giving"), F.sum("_n").alias("_amounts"),
        F.max("_max").alias("largest_gift"),
        F.sum("_major").cast("decimal(25,2)").alias("major_gift_total"),
        F.sum("_leadership").cast("decimal(25,2)").alias("leadership_gift_total"))
    gifts = distinct_count(rows, ["fiscal_year"], "gift_id", "total_gifts")
    return (per_year.join(gifts, "fiscal_year", "left")
            .select("fiscal_year", "unique_donors",
                    F.coalesce(F.col("total_gifts"), F.lit(0)).cast("bigint").alias("total_gifts"),
                    "total_giving",
                    rounded_quotient(F.col("total_giving"), F.col("_amounts"), 2, 19, 2).alias("avg_gift"),
                    "largest_gift", "major_gift_total", "leadership_gift_total")
            .orderBy("fiscal_year"))


def approx_donor_counts(gift: DataFrame, config: ModelConfig = DEFAULT_CONFIG, rsd: float = 0.01) -> DataFrame:
    """Giving trend with HyperLogLog++ estimates instead of exact distinct counts.

    Estimates merge map-side in fixed-size sketches, so no (year, id) pairs
    are shuffled; at rsd=0.01 the error stays well inside 5%.
    """
    fy = F.col("fiscal_year")
    rows = hard_credit(gift).where(fy.between(config.trend_first_fy, config.trend_last_fy))
    return (rows.groupBy("fiscal_year")
            .agg(F.approx_count_distinct(KEY, rsd).alias("approx_unique_donors"),
                 F.approx_count_distinct("gift_id", rsd).alias("approx_total_gifts"),
                 F.sum("gift_amount").alias("total_giving"))
            .orderBy("fiscal_year"))


def fund_giving_by_year(gift: DataFrame) -> DataFrame:
    """Hard-credit giving per (fund, fiscal year)."""
    return grouped_with_distinct(hard_credit(gift), ["fund_code", "fiscal_year"], {"gifts": "gift_id", "donors": KEY},
                                 F.sum("gift_amount").alias("total_giving"))


def gift_type_by_year(gift: DataFrame) -> DataFrame:
    """Hard-credit giving per (fiscal year, gift type)."""
    return (hard_credit(gift).groupBy("fiscal_year", "gift_type")
            .agg(F.count_distinct("gift_id").alias("gifts"),
                 F.sum("gift_amount").alias("total_giving"),
                 F.max("gift_amount").alias("largest_gift")))


def donor_retention(gift: DataFrame) -> DataFrame:
    """Per fiscal year, how many of the previous year's donors gave again.

    Donors per year are the distinct (year, id) pairs; shifting them one year
    forward and joining on (year, id) finds the retained ones.  The join key
    includes the id, so a large year spreads over many tasks.
    """
    donors = hard_credit(gift).where(F.col("fiscal_year").isNotNull()) \
        .select("fiscal_year", KEY).distinct()
    prior = donors.select((F.col("fiscal_year") + 1).alias("fiscal_year"), KEY)
    per_year = donors.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("_donors"))
    prior_counts = per_year.select((F.col("fiscal_year") + 1).alias("fiscal_year"),
                                   F.col("_donors").alias("prior_donors"))
    retained = (donors.join(prior, ["fiscal_year", KEY])
                .groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("retained_donors")))
    return (per_year.select("fiscal_year").join(prior_counts, "fiscal_year")
            .join(retained, "fiscal_year", "left")
            .select("fiscal_year", F.col("prior_donors").cast("bigint"),
                    F.coalesce(F.col("retained_donors"), F.lit(0)).cast("bigint").alias("retained_donors"))
            .withColumn("retention_rate", percentage(F.col("retained_donors"), F.col("prior_donors")))
            .orderBy("fiscal_year"))


def ineligible_giving(constituent: DataFrame, gift: DataFrame) -> DataFrame:
    """Hard-credit giving split by why (or whether) the donor may be solicited.

    Person flags are reduced to one status row per id and gifts to one row per
    (id, gift) before they meet.
    """
    status = constituent.groupBy(KEY).agg(
        F.max(F.when(eligibility(), 1).otherwise(0)).alias("_eligible"),
        F.max(F.when(F.col("is_deceased") == F.lit(True), 1).otherwise(0)).alias("_deceased"),
        F.max(F.when(F.col("is_disqualified") == F.lit(True), 1).otherwise(0)).alias("_disqualified"),
        F.lit(1).alias("_on_file"))
    reason = (F.when(F.col("_eligible") == 1, "eligible")
              .when(F.col("_on_file").isNull(), "not_on_file")
              .when(F.col("_deceased") == 1, "deceased")
              .when(F.col("_disqualified") == 1, "disqualified")
              .otherwise("unknown_flag"))
    gifts = hard_credit(gift).groupBy(KEY, "gift_id").agg(F.sum("gift_amount").alias("_amount"))
    return grouped_with_distinct(gifts.join(status, KEY, "left").withColumn("reason", reason), ["reason"],
                                 {"donors": KEY, "gifts": "gift_id"},
                                 F.sum("_amount").cast("decimal(25,2)").alias("total_giving"))


def engagement_trend(engagement: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Interactions per (fiscal year, type) over the reporting window."""
    fy = F.col("fiscal_year")
    return grouped_with_distinct(engagement.where(fy.between(config.trend_first_fy, config.trend_last_fy)),
                                 ["fiscal_year", "engagement_type"], {"engagements": "engagement_id", "people": KEY})


def staff_activity(engagement: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per staff member: interactions, visits, declined opportunities, people, last year."""
    etype = F.col("engagement_type")
    eid = F.col("engagement_id")
    rows = engagement.where(F.col("staff_name").isNotNull()).select(
        "staff_name", KEY, "fiscal_year", eid, F.when(etype == config.visit_type, eid).alias("_visit"),
        F.when(etype == config.declined_type, eid).alias("_declined"))
    return grouped_with_distinct(
        rows, ["staff_name"], {"engagements": "engagement_id", "visits": "_visit", "declined": "_declined", "people": KEY},
        F.max("fiscal_year").alias("last_fiscal_year"))


def external_category_summary(external: DataFrame) -> DataFrame:
    """Outside philanthropy per organisation category."""
    return grouped_with_distinct(
        external, ["org_category"], {"gifts": "ext_gift_id", "people": KEY, "organizations": "organization_name"},
        F.sum("high_gift_amount").alias("total_high"), F.max("high_gift_amount").alias("largest_high"))


def approx_outside_reach(external: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate people and organisations per category, exact row counts."""
    return (external.groupBy("org_category")
            .agg(F.approx_count_distinct(KEY, rsd).alias("approx_people"),
                 F.approx_count_distinct("organization_name", rsd).alias("approx_organizations"),
                 F.count(F.lit(1)).alias("gifts_rows")))


def top_outside_recipients(external: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The outside organisations supported by the most people (a top-k report)."""
    return (grouped_with_distinct(external.where(F.col("organization_name").isNotNull()), ["organization_name"],
                                  {"people": KEY, "gifts": "ext_gift_id"}, F.sum("high_gift_amount").alias("total_high"))
            .orderBy(F.col("people").desc(), F.col("organization_name"))
            .limit(config.top_recipients))


def multi_assignment_people(assignment: DataFrame) -> DataFrame:
    """People with two or more assignment rows, their officers and statuses.

    The status list is a set of distinct status values, so it stays small
    however many rows a person has.
    """
    return (assignment.groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("assignment_rows"),
                 F.count_distinct("assigned_to").alias("distinct_officers"),
                 F.array_sort(F.collect_set("status")).alias("statuses"))
            .where(F.col("assignment_rows") >= 2))


def top_lifetime_donors(constituent: DataFrame, gift_summary: DataFrame,
                        config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible people with the largest lifetime hard-credit giving (top-k)."""
    names = (constituent.where(eligibility())
             .groupBy(KEY).agg(F.max(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))
                               .alias("full_name")))
    return (gift_summary.where(F.col("lifetime_giving").isNotNull())
            .join(names, KEY)
            .orderBy(F.col("lifetime_giving").desc(), F.col(KEY))
            .limit(config.top_donors)
            .select(KEY, "full_name", "lifetime_giving", "total_gift_count"))


def lapsed_donors(gift: DataFrame) -> DataFrame:
    """Per fiscal year, the previous year's hard-credit donors who did not give again.

    Like `donor_retention`, donors are distinct (year, id) pairs; the prior
    year's donors are anti-joined to this year's on (year, id).
    lapsed_giving is what the lapsed donors gave in the prior year.
    """
    hard = hard_credit(gift).where(F.col("fiscal_year").isNotNull())
    prior = (hard.groupBy((F.col("fiscal_year") + 1).alias("fiscal_year"), KEY)
             .agg(F.sum("gift_amount").alias("_given")))
    donors = hard.select("fiscal_year", KEY).distinct()
    years = donors.select("fiscal_year").distinct()
    lapsed = prior.join(donors, ["fiscal_year", KEY], "left_anti")
    counts = lapsed.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("lapsed_donors"),
                                               F.sum("_given").alias("lapsed_giving"))
    with_prior = years.join(prior.select("fiscal_year").distinct(), "fiscal_year")
    return (with_prior.join(counts, "fiscal_year", "left")
            .select("fiscal_year",
                    F.coalesce(F.col("lapsed_donors"), F.lit(0)).cast("bigint").alias("lapsed_donors"),
                    F.col("lapsed_giving").cast("decimal(25,2)").alias("lapsed_giving"))
            .orderBy("fiscal_year"))


def _band_labels(floors: list[int]) -> list[str]:
    labels = [f"{floors[0]} and up"]
    labels += [f"{low} to under {high}" for high, low in zip(floors, floors[1:])]
    return labels + [f"under {floors[-1]}", "no amount"]


def giving_pyramid(gift: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Donors and giving per gift-size band per fiscal year (a gift table).

    Each donor's hard-credit total for the year picks the band; band_rank 1
    is the largest band.  A total below the lowest floor (net refunds) and a
    year whose amounts are all NULL have bands of their own, so every donor
    year is counted once.  Cumulative columns run from the top band down,
    as a campaign gift table reads.  Both aggregations combine map-side, so
    a donor or year holding most rows is reduced before the shuffle; the
    window then runs over at most (years x bands) rows.
    """
    floors = sorted(config.gift_band_floors, reverse=True)
    labels = _band_labels(floors)
    total = F.col("_total")
    rank = F.when(total.isNull(), F.lit(len(floors) + 2))
    for i, floor in enumerate(floors):
        rank = rank.when(total >= floor, F.lit(i + 1))
    rank = rank.otherwise(F.lit(len(floors) + 1))
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("band_rank"))

    per_donor = (hard_credit(gift).where(F.col("fiscal_year").isNotNull())
                 .groupBy("fiscal_year", KEY).agg(F.sum("gift_amount").alias("_total")))
    bands = (per_donor.groupBy("fiscal_year", rank.alias("band_rank"))
             .agg(F.count(F.lit(1)).alias("donors"), F.sum(total).alias("_giving"),
                  F.max(total).alias("_largest"), F.min(total).alias("_smallest")))
    running = (Window.partitionBy("fiscal_year").orderBy("band_rank")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    money = "decimal(25,2)"
    return bands.select(
        "fiscal_year", "band_rank", label.alias("gift_band"),
        F.col("donors").cast("bigint").alias("donors"),
        F.col("_giving").cast(money).alias("band_giving"),
        F.col("_largest").cast(money).alias("largest_donor_total"),
        F.col("_smallest").cast(money).alias("smallest_donor_total"),
        F.sum("donors").over(running).cast("bigint").alias("cumulative_donors"),
        F.sum("_giving").over(running).cast(money).alias("cumulative_giving"))


def renewal_lists(constituent: DataFrame, gift: DataFrame, assignment: DataFrame,
                  config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Eligible donors to ask for a renewal gift in the renewal fiscal year.

    Gifts after the renewal year are ignored (the list is as of that year).
    renewal_group is LYBUNT when the last hard-credit gift fell in the year
    before ("last year but unfortunately not this"), SYBUNT when it fell in
    an earlier year ("some year but unfortunately not this"); people who
    gave in the renewal year are not listed.  officers is the sorted set of
    named officers on the person's open assignments (empty when none).

    Gifts and assignments are each reduced to one row per person with
    map-side partial aggregation, so a person holding most rows never
    reaches one task whole; the three per-person sides then join on the id.
    """
    renew = config.renewal_fy
    fy = F.col("fiscal_year")
    amount = F.col("gift_amount")
    given = (hard_credit(gift)
             .where(fy.isNotNull() & (fy <= renew) & F.col(KEY).isNotNull())
             .groupBy(KEY)
             .agg(F.max(fy).alias("last_gift_fy"), F.max("gift_date").alias("last_gift_date"),
                  F.sum(F.when(fy == renew - 1, amount)).alias("_last_year"),
                  F.sum(amount).alias("_lifetime"))
             .where(F.col("last_gift_fy") < renew))
    names = (constituent.where(eligibility())
             .groupBy(KEY).agg(F.max(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))
                               .alias("full_name")))
    officers = (assignment.where(F.col(KEY).isNotNull() & F.col("status").isin(*config.open_statuses))
                .groupBy(KEY).agg(F.array_sort(F.collect_set("assigned_to")).alias("_officers")))
    no_officers = F.array().cast("array<string>")
    money = "decimal(25,2)"
    return (given.join(names, KEY).join(officers, KEY, "left")
            .select(KEY, "full_name",
                    F.when(F.col("last_gift_fy") == renew - 1, F.lit("LYBUNT"))
                    .otherwise(F.lit("SYBUNT")).alias("renewal_group"),
                    "last_gift_fy", "last_gift_date",
                    F.col("_last_year").cast(money).alias("last_year_giving"),
                    F.col("_lifetime").cast(money).alias("lifetime_giving"),
                    F.coalesce(F.col("_officers"), no_officers).alias("officers")))


def officer_pipeline_aging(assignment: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """How long each officer's open assignments have sat in each stage, as of a date.

    Assignments of a status outside `open_statuses` are closed and left out;
    exact repeated rows count once.

    Age is whole days from the assignment date to `pipeline_as_of`;
    assignments dated after it are left out, and undated rows are counted
    (in `assignments` and `undated`) but not aged.  A NULL officer or stage
    is a group of its own.  Old assignments in early stages point to stalled
    prospects.  One aggregation with map-side partial sums, so an officer
    holding most rows is reduced before the shuffle.
    """
    as_of = F.to_date(F.lit(config.pipeline_as_of))
    day = F.col("assignment_date")
    still_open = F.col("status").isin(*config.open_statuses)
    rows = assignment.where(still_open & (day.isNull() | (day <= as_of))).distinct()
    age = F.datediff(as_of, day)
    agg = (rows.groupBy("assigned_to", "stage")
           .agg(F.count(F.lit(1)).alias("assignments"),
                F.count_if(day.isNull()).alias("undated"),
                F.count(age).alias("_dated"),
                F.sum(age.cast("bigint")).alias("_days"),
                F.max(age).alias("oldest_days"),
                F.min(age).alias("newest_days"),
                F.count_if(age < 365).alias("under_1_year"),
                F.count_if((age >= 365) & (age < 730)).alias("one_to_2_years"),
                F.count_if(age >= 730).alias("over_2_years")))
    return agg.select("assigned_to", "stage", "assignments", "undated",
                      rounded_quotient(F.col("_days"), F.col("_dated"), 1, 12).alias("avg_days"),
                      "oldest_days", "newest_days", "under_1_year", "one_to_2_years", "over_2_years")
