from decimal import Decimal as D

from pyspark.sql import functions as F

from prospectlens.functions.columns import fiscal_year_of, full_name
from prospectlens.functions.rounding import exact_mean, percentage, rounded_quotient


def test_half_away_from_zero_exact(spark):
    df = spark.createDataFrame([(201, 200), (23, 80), (-5, 2), (-1001, 2), (0, 3), (None, 2), (5, 0), (1, 3)],
                               "n long, d long").withColumn("m", (F.col("n") / 100).cast("decimal(25,2)"))
    got = [tuple(r) for r in df.select(rounded_quotient(F.col("m"), F.col("d"), 2, 21, 2),
                                       rounded_quotient(F.col("m"), F.col("d"), 6, 19, 2)).collect()]
    assert got == [(D("0.01"), D("0.010050")), (D("0.00"), D("0.002875")), (D("-0.03"), D("-0.025000")),
                   (D("-5.01"), D("-5.005000")), (D("0.00"), D("0.000000")), (None, None), (None, None),
                   (D("0.00"), D("0.003333"))]


def test_percentage_rounds_exact_quotient(spark):
    df = spark.createDataFrame([(23, 80), (1, 3), (2, 3), (0, 5), (7, 0)], "a long, b long")
    got = [r[0] for r in df.select(percentage(F.col("a"), F.col("b"))).collect()]
    assert got == [D("28.8"), D("33.3"), D("66.7"), D("0.0"), None]


def test_fiscal_year_boundaries(spark):
    df = spark.createDataFrame([("2015-06-30",), ("2015-07-01",), (None,)], "d string") \
        .select(F.to_date("d").alias("d"))
    assert [r[0] for r in df.select(fiscal_year_of(F.col("d"))).collect()] == [2015, 2016, None]


def test_full_name_keeps_parts(spark):
    df = spark.createDataFrame([(" Ann", "Lee "), ("", "X"), (None, "Y"), ("Zoë", None)], "f string, l string")
    got = [r[0] for r in df.select(full_name(F.col("f"), F.col("l"))).collect()]
    assert got == [" Ann Lee ", " X", None, None]


def test_means_near_the_type_limit_do_not_overflow(spark):
    df = spark.createDataFrame([(D("9999999999999.99"), 1), (D("-9999999999999.99"), 1), (D("1.00"), 0)],
                               "total decimal(25,2), n bigint")
    got = [r[0] for r in df.select(exact_mean(df.total, df.n, 6, 19, 2)).collect()]
    assert got == [D("9999999999999.990000"), D("-9999999999999.990000"), None]
