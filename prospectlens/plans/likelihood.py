"""How likely each eligible person is to give next year, learned from past giving.

The model is trained on an earlier year, with what was known before that year began, and applied
to what is known before the forecast year.  What people did is described by a few small
whole numbers, so the population falls into a bounded number of profiles.  The regression runs on
these, weighted by people: its cost doesn't grow with the data, and its
result doesn't depend on how rows are spread.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..operators.scoring import eligibility
from ..operators.summaries import KEY, hard_credit

PROFILE = ("years_since_gift", "recent_years_given", "years_given", "recent_contacts", "outside_years")
#: A gift longer ago than this counts as none.
LONGEST_GAP = 8


def known_before(people: DataFrame, gift: DataFrame, engagement: DataFrame, external: DataFrame, year: int) -> DataFrame:
    """Each person's profile from rows dated before fiscal year `year` began.

    That year begins in July of the calendar year before it, so outside
    gifts count up to the last full calendar year.  Rows without a year are left out.
    """
    given = hard_credit(gift).where(F.col("fiscal_year") < year).select(KEY, "fiscal_year").distinct()
    gifts = given.groupBy(KEY).agg(
        (year - F.max("fiscal_year")).alias("gap"), F.count(F.lit(1)).alias("given"),
        F.count_if(F.col("fiscal_year") >= year - 5).alias("recent"))
    contacts = (engagement.where(F.col("fiscal_year").between(year - 3, year - 1)).select(KEY, "fiscal_year").distinct()
                .groupBy(KEY).agg(F.count(F.lit(1)).alias("contacts")))
    outside = (external.where(F.col("gift_year").between(year - 6, year - 2)).select(KEY, "gift_year").distinct()
               .groupBy(KEY).agg(F.count(F.lit(1)).alias("outside")))
    number = lambda name, most: F.least(F.coalesce(F.col(name), F.lit(0)), F.lit(most)).cast("int")
    gap = F.least(F.coalesce("gap", F.lit(LONGEST_GAP)), F.lit(LONGEST_GAP)).cast("int")
    return (people.join(gifts, KEY, "left").join(contacts, KEY, "left").join(outside, KEY, "left")
            .select(KEY, gap.alias("years_since_gift"), number("recent", 5).alias("recent_years_given"),
                    number("given", 10).alias("years_given"), number("contacts", 3).alias("recent_contacts"),
                    number("outside", 5).alias("outside_years")))


def _with_outcome(profiles: DataFrame, gift: DataFrame, year: int) -> DataFrame:
    givers = hard_credit(gift).where(F.col("fiscal_year") == year).select(KEY, F.lit(True).alias("gave")).distinct()
    return profiles.join(givers, KEY, "left").withColumn("gave", F.coalesce("gave", F.lit(False)))


def _vectors(profiles: DataFrame) -> DataFrame:
    """Profiles as model input, with a column of its own for each number of years since the last gift."""
    gaps = {f"gap_{n}": (F.col("years_since_gift") == n).cast("double") for n in range(1, LONGEST_GAP)}
    return VectorAssembler(inputCols=[*gaps, *PROFILE[1:]], outputCol="features").transform(profiles.withColumns(gaps))


def donor_likelihood(constituent: DataFrame, gift: DataFrame, engagement: DataFrame, external: DataFrame,
                     config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per eligible person: whether they gave in the forecast year, and how likely that was beforehand (0 to 1)."""
    year = config.forecast_fy
    people = constituent.where(eligibility()).select(KEY).distinct()
    earlier = _with_outcome(known_before(people, gift, engagement, external, year - 1), gift, year - 1)
    groups = earlier.groupBy(*PROFILE, F.col("gave").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("people"))
    # A few thousand profiles at most, in a fixed order: training gives the same weights every time.
    groups = _vectors(groups.coalesce(1).sortWithinPartitions(*PROFILE, "label"))
    now = _with_outcome(known_before(people, gift, engagement, external, year), gift, year)
    if groups.isEmpty():
        return now.select(KEY, F.col("gave").alias("gave_next_year"), F.lit(0.0).alias("likelihood"))
    model = LogisticRegression(labelCol="label", weightCol="people", regParam=1e-4, maxIter=50).fit(groups)
    return (model.transform(_vectors(now))
            .select(KEY, F.col("gave").alias("gave_next_year"), vector_to_array("probability")[1].alias("likelihood")))
