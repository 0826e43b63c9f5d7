"""Set-based loads checked against sequential models on random inputs."""

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.dates import delivery_midnight
from strata.operators.history import VersionedTable
from strata.plans import driver_history as dh
from strata.plans import racing

DATES = ["2021-01-03", "2021-01-10", "2021-01-17", "2021-01-24"]
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up driver updates: keys, delivery dates, valid and invalid birth dates, names.
update_rows = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(DATES), st.sampled_from(["1990-01-01", "bad", None]),
              st.sampled_from(["Ann", "ANN", None])),
    min_size=1, max_size=25,
)


def sequential_model(rows):
    """Apply deliveries one by one in date order; return states per version."""
    rows = sorted(set(rows), key=lambda r: r[1])
    per_delivery = {}
    for key, day, dob, name in rows:
        per_delivery.setdefault(day, {})[key] = (dob, name)
    state, states = {}, [{}]
    for day in sorted(per_delivery):
        when = dt.date.fromisoformat(day)
        for key, (dob, name) in per_delivery[day].items():
            dob_date = dt.date.fromisoformat(dob) if dob and dob[0].isdigit() else None
            if key in state:
                state[key] = (dob_date, name, state[key][2], when)
            else:
                state[key] = (dob_date, name, when, None)
        states.append(dict(state))
    return states


@SLOW
@given(update_rows)
def test_bulk_delivery_merge_equals_sequential_merges(spark, rows):
    # One row per (driver, delivery): conflicting rows are a separate, failing case.
    chosen = {}
    for key, day, dob, name in rows:
        chosen.setdefault((key, day), (key, day, dob, name))
    rows = list(chosen.values()) + list(chosen.values())[:2]
    df = spark.createDataFrame(rows, "driverId BIGINT, file_date STRING, dob STRING, forename STRING")
    df = df.select("driverId", "dob", F.struct("forename", F.lit("X").alias("surname")).alias("name"),
                   "file_date")
    root = f"{spark.conf.get('spark.checkpoint.dir')}/prop-{uuid.uuid4().hex}"
    table = VersionedTable.create(spark, root, dh.DRIVER_TABLE_SCHEMA, ["driverId"])
    table.apply_deliveries(dh.typed_updates(df), "file_date", delivery_midnight("file_date"))
    states = sequential_model(rows)
    assert table.latest_version() == len(states) - 1
    for version, want in enumerate(states):
        got = {r["driverId"]: (r["dob"], r["forename"], r["createdDate"], r["updatedDate"])
               for r in table.read(version).collect()}
        assert got == want


result_rows = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 3), st.sampled_from(DATES), st.integers(0, 25)),
    min_size=1, max_size=30,
)


@SLOW
@given(result_rows, st.randoms(use_true_random=False))
def test_results_load_in_any_batch_order_keeps_latest_delivery(spark, rows, rnd):
    raw = [(race * 100 + car, race, car, float(pts), day) for race, car, day, pts in rows]
    schema = "resultId BIGINT, raceId BIGINT, driverId BIGINT, points FLOAT, file_date STRING"
    cols = {c: F.lit(None).cast(t) for c, t in [
        ("constructorId", "bigint"), ("number", "int"), ("grid", "int"), ("position", "int"),
        ("positionText", "string"), ("positionOrder", "int"), ("laps", "int"), ("time", "string"),
        ("milliseconds", "int"), ("fastestLap", "int"), ("rank", "int"), ("fastestLapTime", "string"),
        ("fastestLapSpeed", "float"), ("statusId", "int")]}
    out = f"{spark.conf.get('spark.checkpoint.dir')}/prop-{uuid.uuid4().hex}"
    days = sorted({r[4] for r in raw})
    rnd.shuffle(days)
    for i in range(0, len(days), 2):
        batch = [r for r in raw if r[4] in days[i:i + 2]]
        racing.apply_results_deliveries(spark, spark.createDataFrame(batch, schema).withColumns(cols), out, "s")
    newest = {}
    for r in raw:
        newest[r[1]] = max(newest.get(r[1], ""), r[4])
    want = sorted((r[0], r[1], r[3], r[4]) for r in raw if r[4] == newest[r[1]])
    got = sorted((r["result_id"], r["race_id"], r["points"], r["file_date"])
                 for r in racing.read_processed_results(spark, out).collect())
    assert got == want


keyed_rows = st.lists(st.tuples(st.integers(1, 8), st.sampled_from(["a", "b", None])), max_size=8,
                      unique_by=lambda r: r[0])


@SLOW
@given(keyed_rows, keyed_rows)
def test_merge_upsert_matches_dictionary_model(spark, target_rows, source_rows):
    from strata.operators import changes
    created, today = dt.date(2020, 1, 1), dt.date(2021, 6, 1)
    target = spark.createDataFrame([(k, v, created, None) for k, v in target_rows],
                                   "id BIGINT, v STRING, createdDate DATE, updatedDate DATE")
    source = spark.createDataFrame(source_rows, "id BIGINT, v STRING")
    got = {r["id"]: (r["v"], r["createdDate"], r["updatedDate"])
           for r in changes.merge_upsert(target, source, ["id"], ["v"], F.lit(today)).collect()}
    model = {k: (v, created, None) for k, v in target_rows}
    for k, v in source_rows:
        model[k] = (v, created, today) if k in model else (v, today, None)
    assert got == model
