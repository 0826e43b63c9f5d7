import datetime as dt
import random

from strata.streaming import sessions

START = dt.datetime(2024, 1, 1)
HOUR = dt.timedelta(hours=1)
SCHEMA = "ts TIMESTAMP_NTZ, user_id BIGINT, note STRING"


def plain_sessions(events, gap):
    found = []
    for ts, user, _ in sorted({e for e in events if None not in e[:2]}, key=lambda e: (e[1], e[0])):
        if found and found[-1][0] == user and ts <= found[-1][2] + gap:
            found[-1] = (user, found[-1][1], ts, found[-1][3] + 1)
        else:
            found.append((user, ts, ts, 1))
    return sorted(found)


def test_sessions_do_not_depend_on_arrival(spark, scratch):
    """Made-up events in random order, with repeats, in batches; the second batch is applied twice, as after a crash."""
    draw = random.Random(2)
    events = [(START + draw.randrange(400) * HOUR / 2, draw.randrange(1, 5), draw.choice("ab")) for _ in range(160)]
    events += draw.sample(events, 30) + [(None, 1, "a"), (START, None, "a")]
    draw.shuffle(events)
    events.sort(key=lambda e: (e[0] or START) + draw.random() * 60 * HOUR)
    gap, lateness = 3 * HOUR, 12 * HOUR
    for number in range(4):
        batch = spark.createDataFrame(events[number * 48:(number + 1) * 48], SCHEMA)
        for _ in range(2 if number == 1 else 1):
            sessions.apply_events(batch, number, scratch, gap, lateness)
    assert sorted(map(tuple, sessions.all_sessions(spark, scratch, gap).collect())) == plain_sessions(events, gap)
    assert spark.read.parquet(f"{scratch}/late").count() > 0
    assert spark.read.parquet(f"{scratch}/rejected").count() == 2
    assert spark.read.parquet(f"{scratch}/sessions").count() > 0
    mark = max(e[0] for e in events if e[0]) - lateness
    left = spark.read.parquet(f"{scratch}/state/batch=3").where("kind <> 'latest'")
    assert all(r.session_end + gap >= mark for r in left.collect())


def test_no_usable_events(spark, scratch):
    sessions.apply_events(spark.createDataFrame([(None, 1, "a")], SCHEMA), 0, scratch, HOUR, HOUR)
    sessions.apply_events(spark.createDataFrame([], SCHEMA), 1, scratch, HOUR, HOUR)
    assert sessions.all_sessions(spark, scratch, HOUR).count() == 0
