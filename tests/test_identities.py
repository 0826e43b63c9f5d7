import numpy as np

from strata.plans import identities

SCHEMA = "record_id string, first_name string, last_name string, age int, state string, country string"


def people(count):
    """Made-up people, of whom every third has the first name Ana; and a changed record of each."""
    draw = np.random.default_rng(8)
    name = lambda: "".join(draw.choice(list("abdefgiklmnoprstuvz"), 7)).capitalize()
    rows = []
    for k in range(count):
        person = ("Ana" if k % 3 == 0 else name(), name(), int(draw.integers(18, 80)), f"S{k % 9}", f"C{k % 4}")
        rows.append((f"{k:04d}", *person))
        first, last, age, state, country = person
        rows.append((f"{k:04d}#", *[(last.upper(), first.upper()), (f" {first}", last[0] + last[2:])][k % 2], age + k % 2,
                     None if k % 5 == 0 else state, country))
    return rows


def test_changed_records_are_found_also_in_split_blocks(spark):
    records = spark.createDataFrame(people(240), SCHEMA)
    truth = records.selectExpr("record_id", "rtrim('#', record_id) AS true_id")
    for largest_block in (500, 20):
        found = identities.same_persons(records, largest_block=largest_block)
        assert found.count() == 480
        precision, recall = identities.link_quality(found, truth)
        assert precision > 0.97 and recall > 0.97


def test_records_without_names_or_partners_stand_alone(spark):
    rows = [("1", None, None, None, None, None), ("2", None, None, None, None, None), ("3", "Eva", "", 30, "S1", None)]
    found = identities.same_persons(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == [("1", "1"), ("2", "2"), ("3", "3")]
    assert identities.same_persons(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quality_counts_pairs(spark):
    found = spark.createDataFrame([("a", "1"), ("b", "1"), ("c", "1"), ("d", "2")], "record_id string, person_id string")
    truth = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y"), ("d", "y")], "record_id string, true_id string")
    assert identities.link_quality(found, truth) == (1 / 3, 1 / 2)


def test_pairs_that_meet_twice_come_once_without_a_shuffle_of_pairs(spark):
    records = spark.createDataFrame([("1", "eva", "eva", 30, "s", "c"), ("2", "eva", "lee", 30, "s", "c"), ("3", "lee", "eva", 31, "s", None)],
                                    "record_id string, first string, last string, age int, state string, country string")
    for largest_block in (500, 2):
        compared = identities._evidence(identities._compared_pairs(records, largest_block))
        met = [("1", "2", 2, 0, 1, 1), ("1", "3", 2, 1, 1, 2), ("2", "3", 4, 1, 1, 2)]
        assert sorted(map(tuple, compared.collect())) == (met if largest_block == 500 else met[2:])
        plan = compared._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan[:plan.index("Join")]
