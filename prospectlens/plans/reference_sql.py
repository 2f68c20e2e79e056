"""Reference SQL (DuckDB) for reports whose result is fully determined.

Reports that depend on how rows with equal scores fall across grade
boundaries, or on top-k ties, have no entry here; tests check their laws.
"""

from ..functions.sql_text import percentage, rounded_ratio
from ..operators.reference_sql import AFFINITY_SCORE_SQL, PROPENSITY_SCORE_SQL, UNIFIED_ROWS_CTE_SQL


def _participation(key: str) -> str:
    return f"""WITH {UNIFIED_ROWS_CTE_SQL},
people AS (
  SELECT {key}, constituent_id, count(*) AS n, sum(nu_lifetime_giving) AS given, sum(total_affinity_score) AS affinity
  FROM unified GROUP BY ALL),
summed AS (
  SELECT {key}, count(constituent_id) AS people, count(constituent_id) FILTER (WHERE given > 0) AS donors,
    sum(n) AS n, sum(given) AS given, sum(affinity) AS affinity
  FROM people GROUP BY ALL)
SELECT {key}, people AS total_constituents, donors AS total_donors,
  {percentage("donors", "people")} AS donor_participation_rate, CAST(given AS DECIMAL(35,2)) AS total_lifetime_giving,
  {rounded_ratio("given", "n", 2, 2, 21)} AS avg_lifetime_giving,
  {rounded_ratio("affinity", "n", 0, 2, 10)} AS avg_affinity_score
FROM summed"""


CONSTITUENT_TYPE_PERFORMANCE_SQL = _participation("constituent_type")
STATE_PERFORMANCE_SQL = _participation("state")
CLASS_YEAR_PERFORMANCE_SQL = _participation("class_year")
RATING_BAND_PERFORMANCE_SQL = _participation("research_rating")

OFFICER_PORTFOLIO_SQL = f"""WITH {UNIFIED_ROWS_CTE_SQL}
SELECT assigned_to, CAST(count(*) AS BIGINT) AS portfolio_rows,
  CAST(count(DISTINCT constituent_id) AS BIGINT) AS prospects,
  CAST(count(DISTINCT CASE WHEN assignment_status = 'Active' THEN constituent_id END) AS BIGINT)
    AS active_prospects,
  CAST(sum(nu_lifetime_giving) AS DECIMAL(35,2)) AS total_lifetime_giving,
  {rounded_ratio("sum(combined_score)", "count(*)", 2, 2, 10)} AS avg_combined_score
FROM unified WHERE assigned_to IS NOT NULL GROUP BY assigned_to"""

STAGE_SUMMARY_SQL = f"""WITH {UNIFIED_ROWS_CTE_SQL}
SELECT prospect_stage, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT constituent_id) AS BIGINT) AS prospects,
  {rounded_ratio("sum(total_affinity_score)", "count(*)", 0, 2, 10)} AS avg_affinity_score,
  {rounded_ratio("sum(total_propensity_score)", "count(*)", 0, 2, 10)} AS avg_propensity_score,
  CAST(count(*) FILTER (WHERE has_major_gift = 1) AS BIGINT) AS with_major_gift
FROM unified GROUP BY prospect_stage"""

FUND_GIVING_BY_YEAR_SQL = """
SELECT fund_code, fiscal_year, CAST(count(DISTINCT gift_id) AS BIGINT) AS gifts,
  CAST(count(DISTINCT constituent_id) AS BIGINT) AS donors, CAST(sum(gift_amount) AS DECIMAL(25,2)) AS total_giving
FROM gift WHERE is_hard_credit = TRUE GROUP BY fund_code, fiscal_year"""

GIFT_TYPE_BY_YEAR_SQL = """
SELECT fiscal_year, gift_type, CAST(count(DISTINCT gift_id) AS BIGINT) AS gifts,
  CAST(sum(gift_amount) AS DECIMAL(25,2)) AS total_giving, max(gift_amount) AS largest_gift
FROM gift WHERE is_hard_credit = TRUE GROUP BY fiscal_year, gift_type"""

DONOR_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT fiscal_year, constituent_id FROM gift
           WHERE is_hard_credit = TRUE AND fiscal_year IS NOT NULL),
y AS (SELECT fiscal_year, count(*) AS n FROM d GROUP BY fiscal_year)
SELECT y.fiscal_year, CAST(p.n AS BIGINT) AS prior_donors,
  CAST((SELECT count(*) FROM d cur JOIN d prev ON cur.constituent_id = prev.constituent_id
        AND prev.fiscal_year = cur.fiscal_year - 1 WHERE cur.fiscal_year = y.fiscal_year) AS BIGINT)
    AS retained_donors,
  {percentage("(SELECT count(*) FROM d cur JOIN d prev ON cur.constituent_id = prev.constituent_id "
              "AND prev.fiscal_year = cur.fiscal_year - 1 WHERE cur.fiscal_year = y.fiscal_year)", "p.n")}
    AS retention_rate
FROM y JOIN y p ON p.fiscal_year = y.fiscal_year - 1"""

INELIGIBLE_GIVING_SQL = """
WITH s AS (
  SELECT constituent_id,
    max(CASE WHEN is_deceased = FALSE AND is_disqualified = FALSE THEN 1 ELSE 0 END) AS elig,
    max(CASE WHEN is_deceased = TRUE THEN 1 ELSE 0 END) AS dec,
    max(CASE WHEN is_disqualified = TRUE THEN 1 ELSE 0 END) AS dis
  FROM constituent GROUP BY constituent_id),
r AS (
  SELECT g.*, CASE WHEN s.elig = 1 THEN 'eligible' WHEN s.constituent_id IS NULL THEN 'not_on_file'
                   WHEN s.dec = 1 THEN 'deceased' WHEN s.dis = 1 THEN 'disqualified' ELSE 'unknown_flag' END
                AS reason
  FROM gift g LEFT JOIN s ON g.constituent_id = s.constituent_id WHERE g.is_hard_credit = TRUE)
SELECT reason, CAST(count(DISTINCT constituent_id) AS BIGINT) AS donors,
  CAST(count(DISTINCT gift_id) AS BIGINT) AS gifts, CAST(sum(gift_amount) AS DECIMAL(25,2)) AS total_giving
FROM r GROUP BY reason"""

ENGAGEMENT_TREND_SQL = """
SELECT fiscal_year, engagement_type, CAST(count(DISTINCT engagement_id) AS BIGINT) AS engagements,
  CAST(count(DISTINCT constituent_id) AS BIGINT) AS people
FROM engagement WHERE fiscal_year BETWEEN 2008 AND 2017 GROUP BY fiscal_year, engagement_type"""

STAFF_ACTIVITY_SQL = """
SELECT staff_name, CAST(count(DISTINCT engagement_id) AS BIGINT) AS engagements,
  CAST(count(DISTINCT CASE WHEN engagement_type = 'Personal Visit' THEN engagement_id END) AS BIGINT) AS visits,
  CAST(count(DISTINCT CASE WHEN engagement_type = 'Declined Opp' THEN engagement_id END) AS BIGINT) AS declined,
  CAST(count(DISTINCT constituent_id) AS BIGINT) AS people, max(fiscal_year) AS last_fiscal_year
FROM engagement WHERE staff_name IS NOT NULL GROUP BY staff_name"""

EXTERNAL_CATEGORY_SUMMARY_SQL = """
SELECT org_category, CAST(count(DISTINCT ext_gift_id) AS BIGINT) AS gifts,
  CAST(count(DISTINCT constituent_id) AS BIGINT) AS people,
  CAST(count(DISTINCT organization_name) AS BIGINT) AS organizations,
  CAST(sum(high_gift_amount) AS DECIMAL(25,2)) AS total_high, max(high_gift_amount) AS largest_high
FROM external_giving GROUP BY org_category"""

MULTI_ASSIGNMENT_PEOPLE_SQL = """
SELECT constituent_id, CAST(count(*) AS BIGINT) AS assignment_rows,
  CAST(count(DISTINCT assigned_to) AS BIGINT) AS distinct_officers,
  coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), []::VARCHAR[]) AS statuses
FROM assignment GROUP BY constituent_id HAVING count(*) >= 2"""

GIFT_ENTRY_BY_DAY_SQL = """
SELECT CAST(created_at AS DATE) AS entry_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(coalesce(sum(CASE WHEN is_hard_credit = TRUE THEN gift_amount ELSE 0 END), 0) AS DECIMAL(25,2))
    AS hard_credit_total,
  CAST(count(*) FILTER (WHERE date_diff('day', gift_date, CAST(created_at AS DATE)) > 60) AS BIGINT) AS late_rows
FROM gift WHERE created_at IS NOT NULL GROUP BY CAST(created_at AS DATE)"""


_UNIFIED_COUNT_SQL = f"WITH {UNIFIED_ROWS_CTE_SQL} SELECT count(*) FROM unified"

_DERIVED_COUNTS = [
    ("giving_summary", "SELECT count(DISTINCT constituent_id) FROM gift WHERE is_hard_credit"),
    ("engagement_summary", "SELECT count(DISTINCT constituent_id) FROM engagement"),
    ("external_giving_summary", "SELECT count(DISTINCT constituent_id) FROM external_giving"),
    ("affinity_score", f"SELECT count(*) FROM ({AFFINITY_SCORE_SQL})"),
    ("propensity_score", f"SELECT count(*) FROM ({PROPENSITY_SCORE_SQL})"),
    ("unified_prospect_model", _UNIFIED_COUNT_SQL),
]

DEPLOY_DATASET_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM {t}"
     for t in ("constituent", "gift", "engagement", "external_giving", "assignment")]
    + [f"SELECT '{name}', CAST(({sql}) AS BIGINT)" for name, sql in _DERIVED_COUNTS])

_VIEW_OF = {"giving_summary": "v_nu_giving_summary", "engagement_summary": "v_engagement_summary",
            "external_giving_summary": "v_external_giving_summary", "affinity_score": "v_affinity_score",
            "propensity_score": "v_propensity_score", "unified_prospect_model": "v_unified_prospect_model"}

REGISTERED_VIEW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{_VIEW_OF[name]}' AS view_name, CAST(({sql}) AS BIGINT) AS rows" for name, sql in _DERIVED_COUNTS)

LAPSED_DONORS_SQL = """
WITH d AS (SELECT fiscal_year, constituent_id, sum(gift_amount) AS given FROM gift
           WHERE is_hard_credit = TRUE AND fiscal_year IS NOT NULL GROUP BY fiscal_year, constituent_id),
y AS (SELECT DISTINCT fiscal_year FROM d)
SELECT y.fiscal_year,
  CAST((SELECT count(*) FROM d p WHERE p.fiscal_year = y.fiscal_year - 1 AND NOT EXISTS
          (SELECT 1 FROM d c WHERE c.fiscal_year = y.fiscal_year AND c.constituent_id = p.constituent_id)) AS BIGINT)
    AS lapsed_donors,
  CAST((SELECT sum(given) FROM d p WHERE p.fiscal_year = y.fiscal_year - 1 AND NOT EXISTS
          (SELECT 1 FROM d c WHERE c.fiscal_year = y.fiscal_year AND c.constituent_id = p.constituent_id))
    AS DECIMAL(25,2)) AS lapsed_giving
FROM y WHERE EXISTS (SELECT 1 FROM d p WHERE p.fiscal_year = y.fiscal_year - 1)"""

# Gift pyramid with the standard band floors 100000, 25000, 10000, 1000, 100, 0.
GIVING_PYRAMID_SQL = """
WITH d AS (SELECT fiscal_year, constituent_id, sum(gift_amount) AS total FROM gift
           WHERE is_hard_credit = TRUE AND fiscal_year IS NOT NULL GROUP BY fiscal_year, constituent_id),
b AS (SELECT fiscal_year, total,
        CASE WHEN total IS NULL THEN 8 WHEN total >= 100000 THEN 1 WHEN total >= 25000 THEN 2
             WHEN total >= 10000 THEN 3 WHEN total >= 1000 THEN 4 WHEN total >= 100 THEN 5
             WHEN total >= 0 THEN 6 ELSE 7 END AS band_rank
      FROM d),
g AS (SELECT fiscal_year, band_rank, count(*) AS donors, sum(total) AS giving,
             max(total) AS largest, min(total) AS smallest FROM b GROUP BY fiscal_year, band_rank)
SELECT fiscal_year, band_rank,
  CASE band_rank WHEN 1 THEN '100000 and up' WHEN 2 THEN '25000 to under 100000'
    WHEN 3 THEN '10000 to under 25000' WHEN 4 THEN '1000 to under 10000' WHEN 5 THEN '100 to under 1000'
    WHEN 6 THEN '0 to under 100' WHEN 7 THEN 'under 0' ELSE 'no amount' END AS gift_band,
  CAST(donors AS BIGINT) AS donors,
  CAST(giving AS DECIMAL(25,2)) AS band_giving,
  CAST(largest AS DECIMAL(25,2)) AS largest_donor_total,
  CAST(smallest AS DECIMAL(25,2)) AS smallest_donor_total,
  CAST(sum(donors) OVER (PARTITION BY fiscal_year ORDER BY band_rank) AS BIGINT) AS cumulative_donors,
  CAST(sum(giving) OVER (PARTITION BY fiscal_year ORDER BY band_rank) AS DECIMAL(25,2)) AS cumulative_giving
FROM g"""

# Renewal lists for the standard renewal fiscal year 2016.
RENEWAL_LISTS_SQL = """
WITH g AS (SELECT constituent_id, max(fiscal_year) AS last_gift_fy, max(gift_date) AS last_gift_date,
             sum(CASE WHEN fiscal_year = 2015 THEN gift_amount END) AS last_year_giving,
             sum(gift_amount) AS lifetime_giving
           FROM gift WHERE is_hard_credit = TRUE AND fiscal_year IS NOT NULL AND fiscal_year <= 2016
             AND constituent_id IS NOT NULL
           GROUP BY constituent_id HAVING max(fiscal_year) < 2016),
n AS (SELECT constituent_id, max(first_name || ' ' || last_name) AS full_name FROM constituent
      WHERE is_deceased = FALSE AND is_disqualified = FALSE GROUP BY constituent_id),
o AS (SELECT constituent_id, list_sort(list(DISTINCT assigned_to) FILTER (WHERE assigned_to IS NOT NULL)) AS officers
      FROM assignment WHERE constituent_id IS NOT NULL AND status IN ('Active', 'Prospect') GROUP BY constituent_id)
SELECT g.constituent_id, n.full_name,
  CASE WHEN g.last_gift_fy = 2015 THEN 'LYBUNT' ELSE 'SYBUNT' END AS renewal_group,
  g.last_gift_fy, g.last_gift_date,
  CAST(g.last_year_giving AS DECIMAL(25,2)) AS last_year_giving,
  CAST(g.lifetime_giving AS DECIMAL(25,2)) AS lifetime_giving,
  coalesce(o.officers, []::VARCHAR[]) AS officers
FROM g JOIN n ON g.constituent_id = n.constituent_id
LEFT JOIN o ON g.constituent_id = o.constituent_id"""

# Pipeline aging as of 2016-06-30.
OFFICER_PIPELINE_AGING_SQL = f"""
WITH a AS (SELECT assigned_to, stage, assignment_date,
             date_diff('day', assignment_date, DATE '2016-06-30') AS age
           FROM (SELECT DISTINCT * FROM assignment WHERE status IN ('Active', 'Prospect'))
           WHERE assignment_date IS NULL OR assignment_date <= DATE '2016-06-30')
SELECT assigned_to, stage, CAST(count(*) AS BIGINT) AS assignments,
  CAST(count(*) FILTER (WHERE assignment_date IS NULL) AS BIGINT) AS undated,
  {rounded_ratio("sum(age)", "count(age)", 0, 1, 12)} AS avg_days,
  max(age) AS oldest_days, min(age) AS newest_days,
  CAST(count(*) FILTER (WHERE age < 365) AS BIGINT) AS under_1_year,
  CAST(count(*) FILTER (WHERE age >= 365 AND age < 730) AS BIGINT) AS one_to_2_years,
  CAST(count(*) FILTER (WHERE age >= 730) AS BIGINT) AS over_2_years
FROM a GROUP BY assigned_to, stage"""
