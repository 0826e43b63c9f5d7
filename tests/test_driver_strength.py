import numpy as np
import pytest

from strata.plans import driver_strength as ds
from tests.conftest import sql_rows
from strata.plans.analytics_queries import CLEAN_RESULTS_SQL

ORDERS_SQL = f"""
SELECT raceId, list(driverId ORDER BY place) AS drivers FROM (
    SELECT raceId, driverId, min((positionOrder, resultId)) AS place FROM ({CLEAN_RESULTS_SQL}) GROUP BY ALL)
GROUP BY raceId
"""


def gradient(orders, strength):
    """Slope of the log-likelihood with prior, per driver and relative change of strength."""
    slope = {driver: 1 - s for driver, s in strength.items()}
    for drivers in orders:
        behind = np.cumsum([strength[d] for d in drivers][::-1])[::-1]
        waited = np.cumsum(1 / behind)
        for driver, sum_so_far in zip(drivers, waited):
            slope[driver] += 1 - strength[driver] * sum_so_far
    return slope


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_strengths_are_most_likely(spark, request, which):
    tables = request.getfixturevalue(which)
    orders = [row[1] for row in sql_rows(tables, ORDERS_SQL)]
    rows = ds.driver_strength_report(spark, tables).collect()
    strength = {r.driver_id: r.strength for r in rows}
    assert len(rows) == len(strength) == len({d for drivers in orders for d in drivers})
    assert {r.driver_id: r.races for r in rows} == {d: sum(d in o for o in orders) for d in strength}
    assert np.mean(list(strength.values())) == pytest.approx(1, abs=1e-3)
    races = {r.driver_id: r.races for r in rows}
    assert all(abs(slope) < 0.005 * (1 + races[driver]) for driver, slope in gradient(orders, strength).items())


def test_two_drivers(spark):
    """A wins two of three races. The best strengths solve 1 - a + 2 - 3a / (a + b) = 0 with a + b = 2."""
    rows = [(race, driver, place, race * 10 + driver) for race, order in enumerate([(1, 2), (1, 2), (2, 1)])
            for place, driver in enumerate(order)] + [(9, 3, 1, 99)]
    clean = spark.createDataFrame(rows, "raceId BIGINT, driverId BIGINT, positionOrder INT, resultId BIGINT")
    strength = {r.driver_id: (r.strength, r.races) for r in ds.driver_strength(clean, tolerance=1e-7).collect()}
    assert strength[1] == (pytest.approx(1.2, abs=1e-4), 3)
    assert strength[2] == (pytest.approx(0.8, abs=1e-4), 3)
    assert strength[3] == (pytest.approx(1.0, abs=1e-4), 1)
    assert ds.driver_strength(clean.limit(0)).count() == 0
