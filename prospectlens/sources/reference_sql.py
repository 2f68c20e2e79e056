"""Reference SQL (DuckDB) for the load and data-quality queries.

Tables are visible under their raw names (constituent, gift, engagement,
external_giving, assignment).
"""

CONSTITUENT_COLUMNS_SQL = """constituent_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
  class_year, degree_type, constituent_type, primary_email, city, state, is_deceased, is_disqualified,
  research_rating, CAST(research_rating_amt AS DECIMAL(15,2)) AS research_rating_amt, nu_affiliation_flag,
  created_at, updated_at"""

LOAD_CONSTITUENTS_SQL = f"SELECT {CONSTITUENT_COLUMNS_SQL} FROM constituent"

LOAD_GIFTS_SQL = """SELECT gift_id, constituent_id, gift_date, fiscal_year, gift_amount, gift_level, fund_code,
  fund_name, gift_type, is_hard_credit, created_at FROM gift"""

LOAD_ENGAGEMENTS_SQL = """SELECT engagement_id, constituent_id, engagement_type, engagement_date, fiscal_year,
  staff_name, notes, created_at FROM engagement"""

LOAD_EXTERNAL_GIVING_SQL = """SELECT ext_gift_id, constituent_id, organization_name, org_category, low_gift_amount,
  high_gift_amount, gift_year, is_nonprofit, created_at FROM external_giving"""

LOAD_ASSIGNMENTS_SQL = """SELECT assignment_id, constituent_id, assigned_to, assignment_date, status, stage,
  prospect_grade, created_at FROM assignment"""

WITH_FULL_NAME_SQL = """SELECT constituent_id, first_name, last_name, first_name || ' ' || last_name AS full_name
FROM constituent"""

WITH_FISCAL_YEAR_SQL = """SELECT gift_id, constituent_id, gift_date,
  CAST(COALESCE(fiscal_year, year(gift_date) + CASE WHEN month(gift_date) >= 7 THEN 1 ELSE 0 END) AS INTEGER)
    AS fiscal_year
FROM gift"""

ENGAGEMENT_FISCAL_YEAR_SQL = """SELECT engagement_id, constituent_id, engagement_date,
  CAST(COALESCE(fiscal_year, year(engagement_date) + CASE WHEN month(engagement_date) >= 7 THEN 1 ELSE 0 END)
    AS INTEGER) AS fiscal_year
FROM engagement"""

# (table, column, declared maximum length) for every checked string column.
_LENGTH_RULES = [
    ("constituent", "constituent_id", 10), ("constituent", "first_name", 50), ("constituent", "last_name", 50),
    ("constituent", "full_name", 100), ("constituent", "degree_type", 20), ("constituent", "constituent_type", 20),
    ("constituent", "primary_email", 100), ("constituent", "city", 50), ("constituent", "state", 2),
    ("constituent", "research_rating", 30),
    ("gift", "gift_id", 20), ("gift", "constituent_id", 10), ("gift", "gift_level", 20), ("gift", "fund_code", 20),
    ("gift", "fund_name", 100), ("gift", "gift_type", 20),
    ("engagement", "engagement_id", 20), ("engagement", "constituent_id", 10),
    ("engagement", "engagement_type", 30), ("engagement", "staff_name", 100), ("engagement", "notes", 500),
    ("external_giving", "ext_gift_id", 20), ("external_giving", "constituent_id", 10),
    ("external_giving", "organization_name", 200), ("external_giving", "org_category", 50),
    ("assignment", "assignment_id", 20), ("assignment", "constituent_id", 10), ("assignment", "assigned_to", 100),
    ("assignment", "status", 20), ("assignment", "stage", 30), ("assignment", "prospect_grade", 2),
]
_NOT_NULL_RULES = [
    ("constituent", "constituent_id"), ("gift", "gift_id"), ("gift", "constituent_id"),
    ("engagement", "engagement_id"), ("engagement", "constituent_id"), ("external_giving", "ext_gift_id"),
    ("external_giving", "constituent_id"), ("assignment", "assignment_id"), ("assignment", "constituent_id"),
]


def _source(table: str) -> str:
    if table == "constituent":
        return "(SELECT *, first_name || ' ' || last_name AS full_name FROM constituent)"
    return table


_checks = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
           f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {t}"
           for t, c in _NOT_NULL_RULES]
_checks += [f"SELECT '{t}', '{c}', 'max_length', CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) "
            f"FROM {_source(t)}" for t, c, n in _LENGTH_RULES]
_checks.append("SELECT 'constituent', 'constituent_id', 'unique', "
               "CAST(count(*) - count(DISTINCT constituent_id) AS BIGINT) FROM constituent")
CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(_checks)


def _broken(table: str) -> str:
    conds = [f"{c} IS NULL" for t, c in _NOT_NULL_RULES if t == table]
    conds += [f"coalesce(length({c}) > {n}, false)" for t, c, n in _LENGTH_RULES if t == table]
    return " OR ".join(conds)


QUARANTINE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) FILTER (WHERE NOT ({_broken(t)})) AS BIGINT) AS valid_rows, "
    f"CAST(count(*) FILTER (WHERE {_broken(t)}) AS BIGINT) AS invalid_rows FROM {_source(t)}"
    for t in ("constituent", "gift", "engagement", "external_giving", "assignment"))

ORPHAN_CHILD_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS orphan_rows, "
    f"CAST(count(DISTINCT constituent_id) AS BIGINT) AS orphan_ids FROM {t} x "
    f"WHERE NOT EXISTS (SELECT 1 FROM constituent c WHERE c.constituent_id = x.constituent_id)"
    for t in ("gift", "engagement", "external_giving", "assignment"))

REPEATED_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS id_value, CAST(count(*) AS BIGINT) AS copies, "
    f"CAST(count(DISTINCT r) AS BIGINT) AS distinct_rows "
    f"FROM (SELECT {k}, ({t}) AS r FROM {t}) GROUP BY {k} HAVING count(*) >= 2"
    for t, k in (("constituent", "constituent_id"), ("gift", "gift_id"), ("engagement", "engagement_id"),
                 ("external_giving", "ext_gift_id"), ("assignment", "assignment_id")))
