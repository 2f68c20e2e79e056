"""Reference SQL (DuckDB) for eligibility, assignments and the scores.

Scores are stated as facts: every row that earns points for a component is
listed with them, and a person has the best fact of each component.
"""

ELIGIBLE_CONSTITUENTS_SQL = """
SELECT constituent_id, first_name || ' ' || last_name AS full_name, constituent_type, is_deceased,
  is_disqualified, updated_at
FROM constituent WHERE is_deceased = FALSE AND is_disqualified = FALSE"""

DECLINED_PENALTY_SQL = """
SELECT c.constituent_id,
  CASE WHEN EXISTS (SELECT 1 FROM engagement e WHERE e.constituent_id = c.constituent_id
                    AND e.engagement_type = 'Declined Opp') THEN -2 ELSE 0 END AS declined_opp_penalty
FROM constituent c WHERE c.is_deceased = FALSE AND c.is_disqualified = FALSE"""

# Points earned by single rows or by a person's history, one row per fact.
_FACTS_SQL = """
  SELECT constituent_id, 'amount_score' AS component, points FROM gift
    JOIN (VALUES ('Major', 3), ('Leadership', 2), ('Annual', 1)) AS level(gift_level, points) USING (gift_level)
    WHERE is_hard_credit
  UNION ALL SELECT constituent_id, 'consistency_score', points FROM gift, (VALUES (3, 1), (5, 2)) AS tier(least, points)
    WHERE is_hard_credit AND fiscal_year BETWEEN 2010 AND 2016
    GROUP BY constituent_id, least, points HAVING count(DISTINCT fiscal_year) >= least
  UNION ALL SELECT constituent_id, 'recency_score', 1 FROM gift WHERE is_hard_credit AND fiscal_year IN (2015, 2016)
  UNION ALL SELECT constituent_id, 'visit_score', 1 FROM engagement
    WHERE engagement_type = 'Personal Visit' AND engagement_id IS NOT NULL
  UNION ALL SELECT constituent_id, 'recent_visit_score', 1 FROM engagement
    WHERE engagement_type = 'Personal Visit' AND fiscal_year IN (2014, 2015, 2016)
  UNION ALL SELECT constituent_id, 'declined_opp_penalty', -2 FROM engagement WHERE engagement_type = 'Declined Opp'
  UNION ALL SELECT constituent_id, 'ext_amount_score', points FROM external_giving
    JOIN (VALUES (1000, 1), (10000, 2)) AS tier(least, points) ON high_gift_amount >= least
  UNION ALL SELECT constituent_id, 'ext_recency_score', 1 FROM external_giving WHERE gift_year >= 2011
  UNION ALL SELECT constituent_id, 'ext_spread_score', 1 FROM external_giving
    GROUP BY constituent_id HAVING count(DISTINCT organization_name) >= 5
  UNION ALL SELECT constituent_id, 'ext_frequency_score', 1 FROM external_giving
    GROUP BY constituent_id HAVING count(DISTINCT ext_gift_id) >= 10
  UNION ALL SELECT constituent_id, 'nonprofit_affiliation_score', 1 FROM external_giving WHERE is_nonprofit
  UNION ALL SELECT constituent_id, 'higher_ed_bonus_score', 2 FROM external_giving WHERE high_gift_amount >= 10000
  UNION ALL SELECT constituent_id, 'higher_ed_bonus_score', 1 FROM external_giving WHERE org_category = 'Higher Ed'
    GROUP BY constituent_id HAVING count(DISTINCT ext_gift_id) >= 10"""

_AFFINITY_FACTS = ("amount_score", "consistency_score", "recency_score", "visit_score", "recent_visit_score",
                   "declined_opp_penalty")
_PROPENSITY_FACTS = ("ext_amount_score", "ext_recency_score", "ext_spread_score", "ext_frequency_score",
                     "nonprofit_affiliation_score", "higher_ed_bonus_score")
_BEST = ", ".join(f"max(points) FILTER (WHERE component = '{c}') AS {c}" for c in _AFFINITY_FACTS + _PROPENSITY_FACTS)
_FILLED = ", ".join(f"coalesce({c}, 0) AS {c}" for c in _AFFINITY_FACTS + _PROPENSITY_FACTS)

# One row per eligible person row with every component and both totals.
SCORED_CTE_SQL = f"""
best AS (SELECT constituent_id, {_BEST} FROM ({_FACTS_SQL}) GROUP BY constituent_id),
components AS (
  SELECT person.*, first_name || ' ' || last_name AS full_name, {_FILLED},
    coalesce(kind.points, 0) AS constituent_score,
    CAST(coalesce(nu_affiliation_flag, FALSE) AS INTEGER) AS nu_affiliation_score
  FROM constituent AS person LEFT JOIN best USING (constituent_id)
  LEFT JOIN (VALUES ('Alumni UG', 3), ('Alumni Grad', 2), ('Parent', 1)) AS kind(constituent_type, points)
    USING (constituent_type)
  WHERE NOT is_deceased AND NOT is_disqualified),
scored AS (
  SELECT *, {" + ".join(_AFFINITY_FACTS)} + constituent_score + nu_affiliation_score AS total_affinity_score,
    {" + ".join(_PROPENSITY_FACTS)} AS total_propensity_score
  FROM components)"""

AFFINITY_SCORE_SQL = f"""WITH {SCORED_CTE_SQL}
SELECT constituent_id, full_name, constituent_type, research_rating, research_rating_amt, amount_score,
  consistency_score, constituent_score, recency_score, visit_score, recent_visit_score, nu_affiliation_score,
  declined_opp_penalty, total_affinity_score
FROM scored"""

PROPENSITY_SCORE_SQL = f"""WITH {SCORED_CTE_SQL}
SELECT constituent_id, full_name, {", ".join(_PROPENSITY_FACTS)}, total_propensity_score FROM scored"""

_MEAN_OF_TOTALS = "CAST({0}.total_affinity_score + {1}.total_propensity_score AS DECIMAL(5,2)) * 0.5"

COMBINED_SCORE_SQL = f"""WITH {SCORED_CTE_SQL}
SELECT constituent_id, total_affinity_score, total_propensity_score,
  CAST({_MEAN_OF_TOTALS.format("scored", "scored")} AS DECIMAL(5,2)) AS combined_score
FROM scored"""

SCORE_HISTOGRAM_SQL = f"""WITH {SCORED_CTE_SQL}
SELECT total_affinity_score, total_propensity_score, count(*) AS rows, count(DISTINCT constituent_id) AS people
FROM scored GROUP BY ALL"""

ATTACH_ASSIGNMENTS_SQL = """
SELECT c.constituent_id, a.assignment_id, a.assigned_to, a.status, a.stage
FROM constituent c LEFT JOIN assignment a ON c.constituent_id = a.constituent_id
WHERE c.is_deceased = FALSE AND c.is_disqualified = FALSE"""

# Unified rows before grading: every eligible row of an id takes the affinity of
# each row of the id, the propensity of each, and each assignment.
UNIFIED_ROWS_CTE_SQL = f"""{SCORED_CTE_SQL},
given AS (
  SELECT constituent_id, sum(gift_amount) AS lifetime_giving, max(CAST(gift_level = 'Major' AS INTEGER)) AS has_major_gift
  FROM gift WHERE is_hard_credit GROUP BY constituent_id),
unified AS (
  SELECT person.constituent_id, person.class_year, person.constituent_type, person.state, person.research_rating,
    coalesce(lifetime_giving, 0) AS nu_lifetime_giving, coalesce(has_major_gift, 0) AS has_major_gift,
    near.total_affinity_score, far.total_propensity_score,
    CAST({_MEAN_OF_TOTALS.format("near", "far")} AS DECIMAL(5,2)) AS combined_score,
    assigned_to, status AS assignment_status, stage AS prospect_stage
  FROM scored AS person LEFT JOIN scored AS near USING (constituent_id) LEFT JOIN scored AS far USING (constituent_id)
  LEFT JOIN given USING (constituent_id) LEFT JOIN assignment USING (constituent_id))"""
