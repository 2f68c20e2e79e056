import random



from prospectlens.operators.scoring import AFFINITY_COMPONENTS, PROPENSITY_COMPONENTS
from prospectlens.plans import whatif

from . import golden


def _synthetic_scored(spark, n_per_group=60):
    """Scored rows made up for the test: two well-separated groups of people."""
    rnd = random.Random(3)
    rows = []
    for g, (aff, prop) in enumerate([(1, 0), (3, 2)]):
        for i in range(n_per_group):
            comps = [aff + rnd.choice([0, 0, 1]) if j % 2 == 0 else aff for j in range(len(AFFINITY_COMPONENTS))]
            props = [prop] * len(PROPENSITY_COMPONENTS)
            rows.append((f"S{g}{i:03d}", g, *comps, *props, sum(comps), sum(props),
                         float(10 ** (2 + 3 * g) + i), float(100 * (1 + 50 * g)), g * 3, g * 5))
    cols = (["constituent_id", "truth"] + list(AFFINITY_COMPONENTS) + list(PROPENSITY_COMPONENTS)
            + ["total_affinity_score", "total_propensity_score", "lifetime_giving", "largest_ext_gift",
               "total_visits", "total_engagements"])
    return spark.createDataFrame(rows, cols)


def test_what_if_with_unchanged_parameters_stays_on_the_diagonal(spark):
    t = golden.tables(spark)
    rows = whatif.compare_models(t, whatif.DEFAULT_CONFIG).collect()
    assert all(r.standard_grade == r.variant_grade for r in rows)
    assert all(r.mean_score_change == 0 for r in rows)
    assert sum(r.people for r in rows) == 6


def test_what_if_moves_recency_windows(spark):
    t = golden.tables(spark)
    variant = whatif.DEFAULT_CONFIG.with_changes(recent_gift_years=(2017,))
    rows = whatif.compare_models(t, variant).collect()
    assert sum(r.people for r in rows) == 6
    assert any(r.mean_score_change != 0 for r in rows)


def test_what_if_reports_change_only_where_the_model_does(spark):
    t = golden.tables(spark)
    same = whatif.compare_reports(t, whatif.DEFAULT_CONFIG).where("item IS NOT NULL").collect()
    assert {r.report for r in same} == {"top_unassigned_prospects", "grade_distribution", "giving_trend",
                                        "constituent_type_performance", "high_capacity_unvisited"}
    trend = [r for r in same if r.report == "giving_trend"]
    assert trend and all(r.standard == r.variant for r in trend)
    # no points for leadership gifts, two for a broad giver
    variant = whatif.DEFAULT_CONFIG.with_changes(gift_level_points=(("Major", 3), ("Annual", 1)), ext_spread_points=2)
    means = {r.item: (int(r.standard), int(r.variant)) for r in whatif.compare_reports(t, variant).collect()
             if r.report == "constituent_type_performance" and r.measure == "avg_affinity_score"}
    assert means["Alumni Grad"] == (5, 4) and means["Alumni UG"] == (12, 12)
