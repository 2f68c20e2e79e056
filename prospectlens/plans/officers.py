"""What gift officers achieve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.summaries import KEY, grouped_with_distinct, hard_credit


def credited_days(gift_days: DataFrame, officers: DataFrame) -> DataFrame:
    """The officers credited for each donor and gift date: those of the latest assignment date up to then.

    `gift_days` has distinct (person, gift_date), `officers` distinct (person,
    assignment_date, assigned_to).  Dates are matched on one timeline per person; it holds
    each calendar day at most twice, however many gifts and assignments there are.
    """
    since = F.max("since").over(Window.partitionBy(KEY).orderBy("day"))
    starts = officers.select(KEY, F.col("assignment_date").alias("day"), F.col("assignment_date").alias("since"),
                             F.lit(False).alias("is_gift")).distinct()
    days = gift_days.select(KEY, F.col("gift_date").alias("day"), F.lit(None).cast("date").alias("since"), F.lit(True).alias("is_gift"))
    timeline = days.unionByName(starts).withColumn("since", since).where(F.col("is_gift") & F.col("since").isNotNull())
    return (timeline.select(KEY, F.col("day").alias("gift_date"), F.col("since").alias("assignment_date"))
            .join(officers, [KEY, "assignment_date"]).select(KEY, "gift_date", "assigned_to"))


def officer_results(assignment: DataFrame, gift: DataFrame) -> DataFrame:
    """Per officer: donors, gifts and giving credited to them while they were the donor's latest officer.

    Officers who share an assignment date each get full credit, once per gift
    row.  Gifts without a date or before the first assignment are nobody's.

    Gifts are first reduced per person, day and gift id, and meet their
    officers on (person, day), so a roll-up donor's gifts are spread over tasks by day.
    """
    officers = (assignment.where(F.col("assigned_to").isNotNull() & F.col("assignment_date").isNotNull())
                .select(KEY, "assignment_date", "assigned_to").distinct())
    gifts = (hard_credit(gift).where(F.col("gift_date").isNotNull())
             .groupBy(KEY, "gift_date", "gift_id").agg(F.sum("gift_amount").alias("amount")))
    credits = credited_days(gifts.select(KEY, "gift_date").distinct(), officers)
    results = grouped_with_distinct(gifts.join(credits, [KEY, "gift_date"]), ["assigned_to"], {"donors": KEY, "gifts": "gift_id"},
                                    F.sum("amount").alias("total"))
    everyone = assignment.where(F.col("assigned_to").isNotNull()).select("assigned_to").distinct()
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return (everyone.join(results, "assigned_to", "left")
            .select("assigned_to", count("donors"), count("gifts"), F.coalesce(F.col("total"), F.lit(0)).cast("decimal(25,2)").alias("total_giving")))
