"""Declared schemas of the five raw extracts.

Column order, types, declared string lengths, NOT NULL columns and declared
defaults.  Lengths count characters.  Nothing here is enforced by the storage
format; `sources.quality` reports and quarantines violations.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

CONSTITUENT_SCHEMA = T.StructType([
    T.StructField("constituent_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("class_year", T.IntegerType()),
    T.StructField("degree_type", T.StringType()),
    T.StructField("constituent_type", T.StringType()),
    T.StructField("primary_email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("is_deceased", T.BooleanType()),
    T.StructField("is_disqualified", T.BooleanType()),
    T.StructField("research_rating", T.StringType()),
    T.StructField("research_rating_amt", MONEY),
    T.StructField("nu_affiliation_flag", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

GIFT_SCHEMA = T.StructType([
    T.StructField("gift_id", T.StringType()),
    T.StructField("constituent_id", T.StringType()),
    T.StructField("gift_date", T.DateType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("gift_amount", MONEY),
    T.StructField("gift_level", T.StringType()),
    T.StructField("fund_code", T.StringType()),
    T.StructField("fund_name", T.StringType()),
    T.StructField("gift_type", T.StringType()),
    T.StructField("is_hard_credit", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ENGAGEMENT_SCHEMA = T.StructType([
    T.StructField("engagement_id", T.StringType()),
    T.StructField("constituent_id", T.StringType()),
    T.StructField("engagement_type", T.StringType()),
    T.StructField("engagement_date", T.DateType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("staff_name", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

EXTERNAL_GIVING_SCHEMA = T.StructType([
    T.StructField("ext_gift_id", T.StringType()),
    T.StructField("constituent_id", T.StringType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("org_category", T.StringType()),
    T.StructField("low_gift_amount", MONEY),
    T.StructField("high_gift_amount", MONEY),
    T.StructField("gift_year", T.IntegerType()),
    T.StructField("is_nonprofit", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ASSIGNMENT_SCHEMA = T.StructType([
    T.StructField("assignment_id", T.StringType()),
    T.StructField("constituent_id", T.StringType()),
    T.StructField("assigned_to", T.StringType()),
    T.StructField("assignment_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("prospect_grade", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "constituent": CONSTITUENT_SCHEMA,
    "gift": GIFT_SCHEMA,
    "engagement": ENGAGEMENT_SCHEMA,
    "external_giving": EXTERNAL_GIVING_SCHEMA,
    "assignment": ASSIGNMENT_SCHEMA,
}

# The record id of each raw table (the column that names one row).
RECORD_ID: dict[str, str] = {
    "constituent": "constituent_id",
    "gift": "gift_id",
    "engagement": "engagement_id",
    "external_giving": "ext_gift_id",
    "assignment": "assignment_id",
}

# Declared NOT NULL columns: each table's own id and its person id.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "constituent": ("constituent_id",),
    "gift": ("gift_id", "constituent_id"),
    "engagement": ("engagement_id", "constituent_id"),
    "external_giving": ("ext_gift_id", "constituent_id"),
    "assignment": ("assignment_id", "constituent_id"),
}

# Declared maximum lengths of string columns, in characters.  full_name is the
# generated column of the person table.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "constituent": {
        "constituent_id": 10, "first_name": 50, "last_name": 50, "full_name": 100,
        "degree_type": 20, "constituent_type": 20, "primary_email": 100, "city": 50,
        "state": 2, "research_rating": 30,
    },
    "gift": {
        "gift_id": 20, "constituent_id": 10, "gift_level": 20, "fund_code": 20,
        "fund_name": 100, "gift_type": 20,
    },
    "engagement": {
        "engagement_id": 20, "constituent_id": 10, "engagement_type": 30,
        "staff_name": 100, "notes": 500,
    },
    "external_giving": {
        "ext_gift_id": 20, "constituent_id": 10, "organization_name": 200, "org_category": 50,
    },
    "assignment": {
        "assignment_id": 20, "constituent_id": 10, "assigned_to": 100, "status": 20,
        "stage": 30, "prospect_grade": 2,
    },
}

# Declared defaults, applied only to a column the extract omits.  The value
# "now" stands for the load time.
DEFAULTS: dict[str, dict[str, object]] = {
    "constituent": {
        "is_deceased": False, "is_disqualified": False, "nu_affiliation_flag": False,
        "created_at": "now", "updated_at": "now",
    },
    "gift": {"is_hard_credit": True, "created_at": "now"},
    "engagement": {"created_at": "now"},
    "external_giving": {"is_nonprofit": True, "created_at": "now"},
    "assignment": {"created_at": "now"},
}

# The documented values of coded columns.
DECLARED_VALUES: dict[str, dict[str, tuple[str, ...]]] = {
    "constituent": {
        "degree_type": ("UG", "GRAD", "CERT"),
        "constituent_type": ("Alumni UG", "Alumni Grad", "Friend", "Parent", "Past Parent"),
    },
    "gift": {"gift_level": ("Annual", "Leadership", "Major"), "gift_type": ("Outright", "Pledge", "Bequest")},
    "engagement": {"engagement_type": ("Personal Visit", "Event", "Volunteer", "Board", "Declined Opp")},
    "external_giving": {"org_category": ("Higher Ed", "Non-Profit", "Religious", "Other")},
    "assignment": {
        "status": ("Active", "Inactive", "Prospect"),
        "stage": ("Identification", "Cultivation", "Solicitation", "Stewardship"),
        "prospect_grade": ("A", "B", "C", "D"),
    },
}

# Extracts that some reports use beside the five of the model.
RELATED_SCHEMAS: dict[str, T.StructType] = {
    "household": T.StructType([
        T.StructField("household_id", T.LongType()),
        T.StructField("constituent_id", T.StringType()),
        T.StructField("member_role", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "pledge_entry": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("pledge_id", T.StringType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("entry_date", T.DateType()),
        T.StructField("amount", MONEY),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
}
