"""Relational operators of the prospect model: summaries, scores, grades."""

from .assignments import attach_assignments, eligible_with_assignments
from .grading import quantile_groups, tile_of
from .scoring import (affinity_score, combined_score, declined_penalty, eligible_constituents,
                      propensity_score, scored_people)
from .summaries import (engagement_summary, external_giving_summary, giving_consistency,
                        giving_summary)

__all__ = [
    "affinity_score", "attach_assignments", "combined_score", "declined_penalty",
    "eligible_constituents", "eligible_with_assignments", "engagement_summary",
    "external_giving_summary", "giving_consistency", "giving_summary", "propensity_score",
    "quantile_groups", "scored_people", "tile_of",
]
