"""Model parameters.

Every year window, threshold, label and point value used by the summaries,
scores, grades and reports lives here, so a what-if run can change one value
without touching the code that applies it.  The defaults are the standard
model.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ModelConfig:
    # Giving summary: a "recent" gift falls in these fiscal years; the campaign
    # window is inclusive on both ends.
    recent_gift_years: tuple[int, ...] = (2015, 2016)
    campaign_first_fy: int = 2010
    campaign_last_fy: int = 2016
    # Consistency points: (minimum campaign years, points), first match wins.
    consistency_points: tuple[tuple[int, int], ...] = ((5, 2), (3, 1))

    # Engagement summary.
    visit_type: str = "Personal Visit"
    declined_type: str = "Declined Opp"
    recent_visit_years: tuple[int, ...] = (2014, 2015, 2016)

    # Outside-giving summary.
    higher_ed_category: str = "Higher Ed"
    broad_min_orgs: int = 5
    frequent_min_gifts: int = 10
    recent_ext_first_year: int = 2011

    # Affinity points.
    gift_level_points: tuple[tuple[str, int], ...] = (("Major", 3), ("Leadership", 2), ("Annual", 1))
    constituent_type_points: tuple[tuple[str, int], ...] = (("Alumni UG", 3), ("Alumni Grad", 2), ("Parent", 1))
    recent_gift_points: int = 1
    visit_points: int = 1
    recent_visit_points: int = 1
    affiliation_points: int = 1
    declined_points: int = -2

    # Propensity points: (minimum largest outside gift, points), first match wins.
    ext_amount_tiers: tuple[tuple[int, int], ...] = ((10000, 2), (1000, 1))
    ext_recency_points: int = 1
    ext_spread_points: int = 1
    ext_frequency_points: int = 1
    nonprofit_points: int = 1
    higher_ed_bonus_min_gift: int = 10000
    higher_ed_bonus_gift_points: int = 2
    higher_ed_bonus_min_count: int = 10
    higher_ed_bonus_count_points: int = 1

    # Grades: one label per quantile group, best first.
    grade_labels: tuple[str, ...] = ("A", "B", "C", "D")

    # Reports.  The trend totals gifts of these two levels apart.
    major_level: str = "Major"
    leadership_level: str = "Leadership"
    trend_first_fy: int = 2008
    trend_last_fy: int = 2017
    top_prospects: int = 50
    unassigned_statuses: tuple[str, ...] = ("Prospect",)
    capacity_min_rating: int = 500000
    capacity_grades: tuple[str, ...] = ("A", "B")
    top_donors: int = 50
    top_recipients: int = 100
    # Gift pyramid: the lower bound of each band of a donor's yearly
    # hard-credit total, largest first.  Totals below the last bound (net
    # refunds) form their own band.
    gift_band_floors: tuple[int, ...] = (100000, 25000, 10000, 1000, 100, 0)
    # Renewal lists: the fiscal year being renewed ("this year").
    renewal_fy: int = 2016
    # Donor likelihood: the fiscal year whose donors are foretold.
    forecast_fy: int = 2017
    # Pipeline aging: assignments are aged as of this date (the last day of
    # the renewal fiscal year); later assignments are not yet in the pipeline.
    pipeline_as_of: str = "2016-06-30"
    open_statuses: tuple[str, ...] = ("Active", "Prospect")

    @property
    def gift_levels(self) -> tuple[str, ...]:
        """Levels the giving summary flags: the standard ones and any other that earns points."""
        return tuple(dict.fromkeys(("Major", "Leadership", "Annual", *[label for label, _ in self.gift_level_points])))

    def with_changes(self, **changes) -> "ModelConfig":
        """A copy with some parameters changed (for what-if runs)."""
        return replace(self, **changes)


DEFAULT_CONFIG = ModelConfig()
