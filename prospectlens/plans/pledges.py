"""Pledges and what has been booked against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.summaries import KEY, hard_credit


def pledge_balances(gift: DataFrame, pledge_entry: DataFrame) -> DataFrame:
    """Per pledge: donors, amount promised, paid and written off, what is still owed, and the last payment.

    Rows of one gift id are one pledge, of their largest amount.  Returned
    payments are negative entries; an overpaid pledge has a negative balance.
    Pledges and entries are each reduced to one row per pledge before they meet.
    """
    pledges = (hard_credit(gift).where(F.col("gift_type") == "Pledge").groupBy("gift_id")
               .agg(F.sort_array(F.collect_set(KEY)).alias("donors"), F.max("gift_amount").alias("pledged")))
    kind = F.lower(F.trim("entry_type"))
    booked = lambda name: F.sum(F.when(kind == name, F.col("amount")))
    entries = pledge_entry.groupBy(F.col("pledge_id").alias("gift_id")).agg(
        booked("payment").alias("paid"), booked("write-off").alias("written_off"),
        F.max(F.when(kind == "payment", F.col("entry_date"))).alias("last_payment_date"))
    total = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("decimal(25,2)")
    return (pledges.join(entries, "gift_id", "left")
            .select("gift_id", "donors", "pledged", total("paid").alias("paid"), total("written_off").alias("written_off"),
                    (F.col("pledged") - total("paid") - total("written_off")).cast("decimal(25,2)").alias("balance"),
                    "last_payment_date"))
