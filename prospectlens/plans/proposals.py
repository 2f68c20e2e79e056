"""A fair first share of the people whom no gift officer looks after yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ModelConfig
from ..operators.grading import score_ranks
from ..operators.scoring import best_combined_scores
from ..operators.summaries import KEY


def assignment_proposal(tables: dict[str, DataFrame], config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One officer for every eligible person without an assignment, or with nothing but prospect assignments.

    People are ranked by score and dealt to the officers in turn, like cards.  So any two
    officers get equally many people of each score, and in all, give or take one.  Officers are those
    with an active assignment; without any, nobody gets one.  Ranks are counted in
    parallel, and every officer meets the same number of people, so no task gets more than its share.
    """
    assignment = tables["assignment"]
    taken = assignment.where(F.col("status").isNotNull() & (F.col("status") != "Prospect")).select(KEY).distinct()
    scores = best_combined_scores(tables["constituent"], tables["gift"], tables["engagement"], tables["external_giving"], config)
    free = score_ranks(scores.join(taken, KEY, "left_anti"), F.col("combined_score") * 2)
    officers = assignment.where((F.col("status") == "Active") & F.col("assigned_to").isNotNull()).select("assigned_to").distinct()
    seats = score_ranks(officers, F.lit(0)).select(F.col("assigned_to").alias("proposed_officer"), F.col("_rank").alias("_seat"))
    turn = F.col("_rank") % F.lit(max(seats.count(), 1)) + 1
    return free.withColumn("_seat", turn).join(seats, "_seat", "left").select(KEY, "combined_score", "proposed_officer")
