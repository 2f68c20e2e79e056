"""A nine-person fixture with hand-derived results for every view and report.

All names, ids and amounts are made up for the tests.  Columns a row does
not list are omitted from the extract, so loads give them their declared
default (or NULL).
"""

from decimal import Decimal as D

from pyspark.sql import types as T

from prospectlens.sources import loaders

PEOPLE = [
    ("C01", "Ada", "Arden", "Alumni UG", False, False, D("1000000.00"), True),
    ("C02", "Bo", "Birch", "Alumni Grad", False, False, D("500000.00"), False),
    ("C03", "Cy", None, "Parent", False, False, D("499999.99"), None),
    ("C04", "Di", "Dale", "Past Parent", False, False, None, False),
    ("C05", "Ed", "Elm", "Friend", False, False, D("750000.00"), False),
    ("C06", "Flo", "Fern", "Alumni UG", True, False, D("900000.00"), True),
    ("C07", "Gus", "Glen", "Friend", False, True, None, False),
    ("C08", "Hal", "Holt", "Friend", None, False, None, False),
    ("C09", "Ivy", "Ives", None, False, False, D("600000.00"), False),
]
GIFTS = [
    ("G01", "C01", 2012, D("100.00"), "Annual", True, "Outright"),
    ("G02", "C01", 2013, D("100.00"), "Annual", True, "Outright"),
    ("G03", "C01", 2014, D("100.00"), "Annual", True, "Outright"),
    ("G04", "C01", 2015, D("5000.00"), "Leadership", True, "Outright"),
    ("G05", "C01", 2016, D("100000.00"), "Major", True, "Pledge"),
    ("G06", "C02", 2009, D("50.00"), "Annual", True, "Outright"),
    ("G07", "C02", 2010, D("2000.00"), "Leadership", True, "Outright"),
    ("G08", "C02", 2011, D("50.00"), "Annual", True, "Outright"),
    ("G09", "C02", 2014, None, "Annual", True, "Outright"),
    ("G10", "C03", 2017, D("25.00"), "Annual", True, "Outright"),
    ("G10", "C03", 2017, D("25.00"), "Annual", True, "Outright"),
    ("G11", "C03", 2007, D("10.00"), "Annual", True, "Outright"),
    ("G12", "C04", 2016, D("90000.00"), "Major", False, "Outright"),
    ("G13", "C04", 2016, D("10.00"), "Annual", None, "Outright"),
    ("G14", "C06", 2016, D("200.01"), "Annual", True, "Outright"),
    ("G15", "C99", 2008, D("40.00"), "Annual", True, "Outright"),
    ("G16", "C99", 2018, D("9000.00"), "Annual", True, "Outright"),
]
ENGAGEMENTS = [
    ("E1", "C01", "Personal Visit", 2014), ("E2", "C02", "Event", 2016),
    ("E3", "C04", "Declined Opp", 2015), ("E4", "C04", "Declined Opp", 2016),
    ("E5", "C09", "Personal Visit", 2013), ("E6", "C09", "Board", 2016),
]
EXTERNAL = (
    [(f"X{i:02d}", "C01", f"Org{(i - 1) % 5 + 1}", "Higher Ed", D("10000.00"), 2011, True) for i in range(1, 11)]
    + [("X11", "C02", "Org6", "Religious", D("10000.00"), 2010, False),
       ("X12", "C03", "Org7", "Other", D("1000.00"), 2010, None)]
    + [(f"X{i:02d}", "C09", f"Org{(i - 13) % 4 + 1}", "Higher Ed", D("999.99"), 2010, True) for i in range(13, 23)]
)
ASSIGNMENTS = [("P1", "C01", "Active"), ("P2", "C03", "Active"), ("P3", "C03", "Prospect"),
               ("P4", "C05", "Inactive"), ("P5", "C09", None)]


def _df(spark, rows, fields):
    schema = T.StructType([T.StructField(n, t) for n, t in fields])
    return spark.createDataFrame(rows, schema)


def raw_tables(spark):
    s, i, b, m = T.StringType(), T.IntegerType(), T.BooleanType(), T.DecimalType(15, 2)
    return {
        "constituent": _df(spark, PEOPLE, [("constituent_id", s), ("first_name", s), ("last_name", s),
                                           ("constituent_type", s), ("is_deceased", b), ("is_disqualified", b),
                                           ("research_rating_amt", m), ("nu_affiliation_flag", b)]),
        "gift": _df(spark, GIFTS, [("gift_id", s), ("constituent_id", s), ("fiscal_year", i), ("gift_amount", m),
                                   ("gift_level", s), ("is_hard_credit", b), ("gift_type", s)]),
        "engagement": _df(spark, ENGAGEMENTS, [("engagement_id", s), ("constituent_id", s),
                                               ("engagement_type", s), ("fiscal_year", i)]),
        "external_giving": _df(spark, EXTERNAL, [("ext_gift_id", s), ("constituent_id", s),
                                                 ("organization_name", s), ("org_category", s),
                                                 ("high_gift_amount", m), ("gift_year", i), ("is_nonprofit", b)]),
        "assignment": _df(spark, ASSIGNMENTS, [("assignment_id", s), ("constituent_id", s), ("status", s)]),
    }


def tables(spark):
    raw = raw_tables(spark)
    return {name: loaders.LOADERS[name](df, now="2017-07-01 00:00:00") for name, df in raw.items()}
