import collections

from pyspark.sql import functions as F

from prospectlens.operators import assignments


def test_hot_ids_are_split_without_changing_the_result(spark):
    # rows made up for the test: one person holds most assignment rows, with exact copies
    people = spark.createDataFrame([("H",), ("H",), ("A",), ("B",)], "constituent_id string")
    rows = ([("P%d" % i, "H", "Officer %d" % (i % 3), "Active", "Cultivation", "A") for i in range(40)]
            + [("Q1", "H", "Officer 1", "Active", "Cultivation", "A")] * 5
            + [("R1", "A", None, None, None, None)])
    asg = spark.createDataFrame(rows, "assignment_id string, constituent_id string, assigned_to string, "
                                      "status string, stage string, prospect_grade string")
    plain = people.join(assignments.assignment_side(asg), "constituent_id", "left")
    split = assignments.attach_assignments(people, asg, salt_buckets=4)
    assert collections.Counter(map(tuple, split.collect())) == collections.Counter(map(tuple, plain.collect()))
    assert split.where(F.col("constituent_id") == "B").count() == 1


def test_replicate_splits_large_copy_counts_exactly(spark):
    from prospectlens.plans.model import replicate
    # rows made up for the test: copy counts below, at and above the chunk size
    rows = spark.createDataFrame([("A", 1, 1), ("B", 2, 7), ("C", 3, 3), ("D", 4, 0)],
                                 "constituent_id string, v int, n long")
    want = collections.Counter({("A", 1): 1, ("B", 2): 7, ("C", 3): 3})
    assert collections.Counter(map(tuple, replicate(rows, "n", 3).collect())) == want


def test_repeated_ids_pair_the_same_with_small_chunks(spark, data_root):
    from prospectlens.plans import jobs, model
    tables = jobs.tables(spark, f"{data_root}/odd")
    scored = model.scored_people(tables["constituent"], tables["gift"], tables["engagement"],
                                 tables["external_giving"])
    cols = ["constituent_id", "assignment_id", "total_affinity_score", "total_propensity_score"]
    wide = model.rows_from_scored(scored, tables["assignment"]).select(*cols)
    narrow = model.rows_from_scored(scored, tables["assignment"], copies_per_task=1).select(*cols)
    assert collections.Counter(map(tuple, narrow.collect())) == collections.Counter(map(tuple, wide.collect()))
