"""The review cube and the OLAP reports over it.

The cube sums review measures per (day, business, user) cell with the user's elite
flag.  It is built by summing reviews into cells first (a map-side combined
aggregate, so a hot business or reviewer is pre-reduced on every map task) and then
keeping the cells whose keys resolve in the dimensions.  That order gives the same
cells as joining each review first, because every dimension has one row per key.

Reports read only the cube.  A cell's calendar attributes are a function of its
``yyyyMMdd`` smart key, computed exactly as the date dimension computes them, and its
elite flag is stored in the cell; so roll-ups, drill-downs and dices are single
aggregations without a join back.  Averages are over cells, not reviews: a cell may
sum several reviews, so average stars can exceed 5.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import bands
from ..operators import relational
from ..schemas import CUBE_COLUMNS, CUBE_KEYS
from .warehouse import WAREHOUSE_SQL, Warehouse, calendar_columns


def cube_cells(fact_rows: DataFrame, *also: str) -> DataFrame:
    """Sum review measures per (date_id, business_id, user_id) and ``also``, counting the reviews."""
    return fact_rows.groupBy(*CUBE_KEYS, *also).agg(
        F.sum("stars_measure").alias("total_stars"),
        F.sum("useful_measure").alias("total_useful"),
        F.sum("funny_measure").alias("total_funny"),
        F.sum("cool_measure").alias("total_cool"),
        F.sum("word_count_measure").alias("total_word_count"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


def resolve_cells(cells: DataFrame, dim_date: DataFrame | None, dim_business: DataFrame,
                  dim_user: DataFrame, *also: str) -> DataFrame:
    """Keep cells whose keys resolve in all three dimensions and attach ``user_type``.

    ``dim_date`` may be None when it is known to hold every day of the cells, as the
    date dimension built from the same review fact does; the join is then skipped.
    """
    kept = cells if dim_date is None else relational.keep_matching(cells, dim_date, "date_id")
    kept = relational.keep_matching(kept, dim_business, "business_id")
    users = dim_user.select("user_id", F.col("elite").alias("user_type"))
    return kept.join(users, on="user_id", how="inner").select(*CUBE_COLUMNS, *also)


def cube_review(fact_rows: DataFrame, dim_date: DataFrame | None, dim_business: DataFrame,
                dim_user: DataFrame) -> DataFrame:
    """Star-joined reviews summed per day, business, user and elite flag."""
    return resolve_cells(cube_cells(fact_rows), dim_date, dim_business, dim_user)


def merge_cells(*parts: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Add up cube parts cell by cell (sums merge, so parts may overlap in cells).

    ``also`` names columns to keep that have one value in each cell.
    """
    out = parts[0].select(*CUBE_COLUMNS, *also)
    for p in parts[1:]:
        out = out.unionByName(p.select(*CUBE_COLUMNS, *also))
    return out.groupBy(*CUBE_KEYS, "user_type", *also).agg(
        *[F.sum(c).alias(c) for c in CUBE_COLUMNS if c not in CUBE_KEYS and c != "user_type"]
    ).select(*CUBE_COLUMNS, *also)


def star_join_reviews(fact_rows: DataFrame, dim_date: DataFrame, dim_business: DataFrame,
                      dim_user: DataFrame) -> DataFrame:
    """Each review the cube counts, with calendar, business and user attributes."""
    dated = fact_rows.select("review_id", "date_id", "business_id", "user_id", "stars_measure",
                             "word_count_measure").join(
        dim_date.select("date_id", "year", "month", "day_of_week"), on="date_id", how="inner")
    placed = dated.join(
        dim_business.select("business_id", "city", "state", "restaurant", "shopping", "popularity"),
        on="business_id", how="inner")
    return placed.join(dim_user.select("user_id", "elite"), on="user_id", how="inner").select(
        "review_id", "date_id", "stars_measure", "word_count_measure", "year", "month", "day_of_week",
        "city", "state", "restaurant", "shopping", "popularity", "elite")


def with_calendar(cube: DataFrame) -> DataFrame:
    """Cube cells with ``year``, ``month``, ``day`` and ``day_of_week`` of their date key."""
    return cube.select("*", *calendar_columns("date_id"))


# ---------------------------------------------------------------- reports

def rollup_by_elite(cube: DataFrame) -> DataFrame:
    """Average votes and words per cell for elite and other users; no total row."""
    return cube.groupBy(F.col("user_type").alias("is_elite")).agg(
        F.avg("total_cool").alias("avg_cool"),
        F.avg("total_useful").alias("avg_useful"),
        F.avg("total_funny").alias("avg_funny"),
        F.avg("total_word_count").alias("avg_word_count"),
    )


def drill_down_year(cube: DataFrame) -> DataFrame:
    """Average words per cell by calendar year and elite flag."""
    return with_calendar(cube).groupBy("year", F.col("user_type").alias("is_elite")).agg(
        F.avg("total_word_count").alias("avg_word_count"))


def drill_down_month(cube: DataFrame) -> DataFrame:
    """Average words per cell by year, month and elite flag."""
    return with_calendar(cube).groupBy("year", "month", F.col("user_type").alias("is_elite")).agg(
        F.avg("total_word_count").alias("avg_word_count"))


def drill_down_weekday(cube: DataFrame) -> DataFrame:
    """Cells, average stars and average words per cell by weekday and elite flag."""
    return with_calendar(cube).groupBy("day_of_week", F.col("user_type").alias("is_elite")).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.avg("total_stars").alias("avg_stars"),
        F.avg("total_word_count").alias("avg_word_count"),
    )


def dice_years(cube: DataFrame, lo: int = 2015, hi: int = 2019) -> DataFrame:
    """Elite versus other reviewers per year of ``lo``..``hi``, sorted by year then label.

    The year range is also applied to the date key itself, so a cube stored by
    ``year_month`` reads only the months of the range.
    """
    lo_key, hi_key = f"{lo:04d}", f"{hi:04d}~"
    diced = with_calendar(cube.where((F.col("date_id") >= lo_key) & (F.col("date_id") <= hi_key)))
    diced = diced.where(F.col("year").between(lo, hi))
    labelled = diced.withColumn("user_type", bands.label_user_type("user_type"))
    report = labelled.groupBy("year", "user_type").agg(
        F.avg("total_word_count").alias("avg_word_count"),
        F.avg("total_stars").alias("avg_stars"),
        F.avg("total_cool").alias("avg_cool"),
        F.avg("total_useful").alias("avg_useful"),
    )
    return relational.sort_report(report, ["year", "user_type"])


def rollup_review_totals(cube: DataFrame) -> DataFrame:
    """Month rows, year subtotals (month NULL) and a grand total (both NULL)."""
    return with_calendar(cube).rollup("year", "month").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("n_reviews").alias("n_reviews"),
        F.sum("total_stars").alias("total_stars"),
        F.sum("total_word_count").alias("total_word_count"),
    )


def dice_restaurants_by_state(cube: DataFrame, dim_business: DataFrame, lo: int = 2015,
                              hi: int = 2019) -> DataFrame:
    """Restaurant cells of ``lo``..``hi`` per state and year."""
    lo_key, hi_key = f"{lo:04d}", f"{hi:04d}~"
    cells = with_calendar(cube.where((F.col("date_id") >= lo_key) & (F.col("date_id") <= hi_key)))
    cells = cells.where(F.col("year").between(lo, hi))
    restaurants = dim_business.where(F.col("restaurant") == 1).select("business_id", "state")
    joined = cells.join(restaurants, on="business_id", how="inner")
    return joined.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.avg("total_stars").alias("avg_stars"),
    )


# ---------------------------------------------------------------- warehouse-bound entry points

def build_cube(wh: Warehouse) -> DataFrame:
    """The cube of a warehouse.

    The warehouse's date dimension is built from the days of this same review fact
    (plus check-in days), so every cell's day resolves and the date join is skipped;
    that spares every report a scan and unpacking of the check-in lists.
    """
    return cube_review(wh.fact_review, None, wh.dim_business, wh.dim_user)


def run_cube_review(spark, source_dir: str) -> DataFrame:
    return build_cube(Warehouse(spark, source_dir))


def run_star_join_reviews(spark, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return star_join_reviews(wh.fact_review, wh.dim_date, wh.dim_business, wh.dim_user)


def run_rollup_by_elite(spark, source_dir: str) -> DataFrame:
    return rollup_by_elite(run_cube_review(spark, source_dir))


def run_drill_down_year(spark, source_dir: str) -> DataFrame:
    return drill_down_year(run_cube_review(spark, source_dir))


def run_drill_down_month(spark, source_dir: str) -> DataFrame:
    return drill_down_month(run_cube_review(spark, source_dir))


def run_drill_down_weekday(spark, source_dir: str) -> DataFrame:
    return drill_down_weekday(run_cube_review(spark, source_dir))


def run_dice_years(spark, source_dir: str) -> DataFrame:
    return dice_years(run_cube_review(spark, source_dir))


def run_rollup_review_totals(spark, source_dir: str) -> DataFrame:
    return rollup_review_totals(run_cube_review(spark, source_dir))


def run_dice_restaurants_by_state(spark, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return dice_restaurants_by_state(build_cube(wh), wh.dim_business)


# ---------------------------------------------------------------- reference SQL



CUBE_REVIEW_SQL = WAREHOUSE_SQL + "SELECT * FROM cube_review"

STAR_JOIN_REVIEWS_SQL = WAREHOUSE_SQL + """
SELECT review_id, date_id, stars_measure, word_count_measure, year, month, day_of_week,
       city, state, restaurant, shopping, popularity, elite
FROM star_join"""

ROLLUP_BY_ELITE_SQL = WAREHOUSE_SQL + """
SELECT user_type AS is_elite, avg(total_cool) AS avg_cool, avg(total_useful) AS avg_useful,
       avg(total_funny) AS avg_funny, avg(total_word_count) AS avg_word_count
FROM cube_review GROUP BY user_type"""

DRILL_DOWN_YEAR_SQL = WAREHOUSE_SQL + """
SELECT year, user_type AS is_elite, avg(total_word_count) AS avg_word_count
FROM cube_calendar GROUP BY year, user_type"""

DRILL_DOWN_MONTH_SQL = WAREHOUSE_SQL + """
SELECT year, month, user_type AS is_elite, avg(total_word_count) AS avg_word_count
FROM cube_calendar GROUP BY year, month, user_type"""

DRILL_DOWN_WEEKDAY_SQL = WAREHOUSE_SQL + """
SELECT day_of_week, user_type AS is_elite, CAST(count(*) AS BIGINT) AS n_cells,
       avg(total_stars) AS avg_stars, avg(total_word_count) AS avg_word_count
FROM cube_calendar GROUP BY day_of_week, user_type"""

DICE_YEARS_SQL = WAREHOUSE_SQL + """
SELECT year, CASE WHEN user_type = 1 THEN 'elite' ELSE 'non-elite' END AS user_type,
       avg(total_word_count) AS avg_word_count, avg(total_stars) AS avg_stars,
       avg(total_cool) AS avg_cool, avg(total_useful) AS avg_useful
FROM cube_calendar
WHERE year BETWEEN 2015 AND 2019
GROUP BY 1, 2
ORDER BY 1, 2"""

ROLLUP_REVIEW_TOTALS_SQL = WAREHOUSE_SQL + """
SELECT year, month, CAST(count(*) AS BIGINT) AS n_cells, CAST(sum(n_reviews) AS BIGINT) AS n_reviews,
       CAST(sum(total_stars) AS BIGINT) AS total_stars,
       CAST(sum(total_word_count) AS BIGINT) AS total_word_count
FROM cube_calendar GROUP BY ROLLUP (year, month)"""

DICE_RESTAURANTS_BY_STATE_SQL = WAREHOUSE_SQL + """
SELECT b.state, c.year, CAST(count(*) AS BIGINT) AS n_cells,
       CAST(count(DISTINCT c.business_id) AS BIGINT) AS n_businesses, avg(c.total_stars) AS avg_stars
FROM cube_calendar c JOIN dim_business b ON c.business_id = b.business_id
WHERE b.restaurant = 1 AND c.year BETWEEN 2015 AND 2019
GROUP BY b.state, c.year"""
