import random
from fractions import Fraction

import numpy as np
import pytest

from strata.plans.pace_breaks import best_split, best_splits, pace_breaks_report
from tests.conftest import duck


def all_splits(count, least=3):
    """Lengths of every way to cut ``count`` laps into stretches of at least ``least``."""
    yield [count]
    for first in range(least, count - least + 1):
        for rest in all_splits(count - first, least):
            yield [first, *rest]


def cost(times, lengths, penalty):
    total, start = Fraction(0), 0
    for length in lengths:
        part = times[start:start + length]
        total += penalty + sum(x * x for x in part) - Fraction(sum(part) ** 2, length)
        start += length
    return total


def test_best_split_equals_trying_all():
    draw = random.Random(4)
    for _ in range(300):
        times = [draw.choice([90, 91, 95]) for _ in range(draw.randrange(1, 14))]
        penalty = draw.choice([0, 1, 4, 20])
        want = min(all_splits(len(times)), key=lambda lengths: (cost(times, lengths, penalty), len(lengths), lengths))
        assert best_split(np.array(times), penalty) == want
    assert best_split(np.array([], np.int64), 5) == []


def test_cars_are_split_together():
    draw = np.random.default_rng(4)
    counts = np.sort(draw.integers(1, 30, 200))[::-1]
    times = draw.choice([90, 91, 95], counts.sum())
    car, stretch, size = best_splits(times, counts, 4)
    for k, own in enumerate(np.split(times, np.cumsum(counts)[:-1])):
        assert size[car == k].tolist() == best_split(own, 4)
        assert stretch[car == k].tolist() == list(range(1, (car == k).sum() + 1))


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_every_lap_is_in_one_stretch(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = duck(tables).sql("""
        SELECT raceId, driverId, list(struct_pack(lap, milliseconds) ORDER BY lap) AS laps
        FROM (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times WHERE lap <> 1) l
        WHERE NOT EXISTS (FROM pit_stops p WHERE (p.raceId, p.driverId, p.lap) = (l.raceId, l.driverId, l.lap))
        GROUP BY ALL""").fetchall()
    want = []
    for race, driver, laps in rows:
        start = 0
        for number, size in enumerate(best_split(np.array([x["milliseconds"] for x in laps]), 5_000_000), 1):
            part = laps[start:start + size]
            want.append((race, driver, number, part[0]["lap"], part[-1]["lap"], size, np.mean([x["milliseconds"] for x in part])))
            start += size
    got = sorted(map(tuple, pace_breaks_report(spark, tables).collect()))
    assert got == [pytest.approx(row) for row in sorted(want)]
    assert any(row[2] > 1 for row in want)
