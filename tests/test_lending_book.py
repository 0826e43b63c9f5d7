
import pytest

from strata.plans import lending_queries as lq
from tests.conftest import assert_same, rows_of, sql_rows


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_default_patterns(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(lq.default_patterns_report(spark, tables), tables, lq.DEFAULT_PATTERNS_SQL)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_loss_reserve_follows_every_payment(spark, request, which):
    tables = request.getfixturevalue(which)
    got, want = rows_of(lq.loss_reserve_report(spark, tables)), sql_rows(tables, lq.LOSS_RESERVE_SQL)
    assert [r[:2] for r in got] == [r[:2] for r in want] and len(got) > 1
    for mine, theirs in zip(got, want):
        assert mine[2:] == pytest.approx(theirs[2:], rel=1e-7, abs=1e-2)


def test_lending_catalog_can_be_set_up_again(spark, tiny_dir, odd_dir):
    before = spark.catalog.currentDatabase()
    for tables in (tiny_dir, odd_dir):
        assert_same(lq.lending_catalog_setup_report(spark, tables), tables, lq.LENDING_CATALOG_SETUP_SQL)
    assert spark.catalog.currentDatabase() == before
