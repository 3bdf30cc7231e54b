"""Incremental jobs: every refresh and merge must equal a full rebuild."""

import pytest

from starmart.plans import refresh
from starmart.plans.warehouse import Warehouse

from .compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_refresh_equals_rebuild(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(refresh.run_refresh_cube(spark, source_dir), refresh.REFRESH_CUBE_SQL, source_dir)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_incremental_fact_equals_rebuild(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    got = refresh.run_incremental_fact_review(spark, source_dir)
    assert_same_rows(got, refresh.INCREMENTAL_FACT_REVIEW_SQL, source_dir)
    assert got.count() == got.select("review_id").distinct().count()


def test_replay_steps_and_final_cube(spark, sf_tiny, tmp_path):
    wh = Warehouse(spark, sf_tiny)
    report = refresh.replay_cube_by_month(wh, str(tmp_path / "replay"))
    assert_same_rows(report, refresh.REPLAY_CUBE_BY_MONTH_SQL, sf_tiny)
    cells = [r["n_cells"] for r in report.orderBy("arrival_month").collect()]
    assert cells == sorted(cells)
    final = refresh.CubeStore(spark, str(tmp_path / "replay")).cube().select(*refresh.CUBE_COLUMNS)
    assert_same_rows(final, refresh.REFRESH_CUBE_SQL, sf_tiny)
