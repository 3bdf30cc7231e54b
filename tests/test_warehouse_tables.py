"""Warehouse tables and cube reports against their reference SQL."""

import pytest

from starmart.plans import cube, warehouse

from .compare import assert_same_rows

CASES = [
    (warehouse.run_fact_review, warehouse.FACT_REVIEW_SQL),
    (warehouse.run_fact_checkin, warehouse.FACT_CHECKIN_SQL),
    (warehouse.run_dim_user, warehouse.DIM_USER_SQL),
    (warehouse.run_dim_business, warehouse.DIM_BUSINESS_SQL),
    (warehouse.run_dim_date, warehouse.DIM_DATE_SQL),
    (cube.run_cube_review, cube.CUBE_REVIEW_SQL),
    (cube.run_star_join_reviews, cube.STAR_JOIN_REVIEWS_SQL),
    (cube.run_rollup_by_elite, cube.ROLLUP_BY_ELITE_SQL),
    (cube.run_drill_down_year, cube.DRILL_DOWN_YEAR_SQL),
    (cube.run_drill_down_month, cube.DRILL_DOWN_MONTH_SQL),
    (cube.run_drill_down_weekday, cube.DRILL_DOWN_WEEKDAY_SQL),
    (cube.run_rollup_review_totals, cube.ROLLUP_REVIEW_TOTALS_SQL),
    (cube.run_dice_restaurants_by_state, cube.DICE_RESTAURANTS_BY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source_dir), sql, source_dir)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_dice_years_sorted_like_reference(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(cube.run_dice_years(spark, source_dir), cube.DICE_YEARS_SQL, source_dir, ordered=True)
