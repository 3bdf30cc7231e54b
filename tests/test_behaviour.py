"""Words, elite phases and quiet listings: against SQL, and on hand-made rows that tell the rules apart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import behaviour

from .compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", ["words_by_rating", "elite_phase_comparison", "quiet_listings"])
def test_against_sql(spark, request, folder, name):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(behaviour, f"run_{name}")(spark, source_dir), getattr(behaviour, f"{name.upper()}_SQL"), source_dir)


def test_words_of_any_script(spark):
    rows = [("Don't DON'T été ́x", 1), ("don кот", 5), ("42!", 4), ("ignored", 3), (None, 1)]
    got = {r.word: tuple(r)[1:] for r in behaviour.words_by_rating(spark.createDataFrame(rows, "text string, stars long")).collect()}
    assert got == {"don": (1, 1, 1.0, 0.5), "t": (1, 0, 1.0, 0.0), "été": (1, 0, 1.0, 0.0), "x": (1, 0, 1.0, 0.0), "кот": (0, 1, 0.0, 0.5)}
    only_low = spark.createDataFrame(rows[:1], "text string, stars long")
    assert {r.high_share for r in behaviour.words_by_rating(only_low).collect()} == {None}


def test_every_review_of_an_elite_user_has_a_phase(spark):
    facts = spark.createDataFrame([("a", f"{year}0101", stars) for year, stars in ((2009, 1), (2010, None), (2011, 2), (2012, 3), (2013, 5), (2013, 4))] + [("b", "20100101", 1)],
                                  "user_id string, date_id string, stars_measure long")
    facts = facts.withColumns({"useful_measure": F.lit(1), "word_count_measure": F.lit(2)})
    years = spark.createDataFrame([("a", 2010), ("a", 2012), ("a", 2012), ("a", None), ("b", None)], "user_id string, year int")
    got = {r.phase: (r.n_users, r.n_reviews, r.avg_stars) for r in behaviour.elite_phase_comparison(facts, years).collect()}
    assert got == {"before": (1, 1, 1.0), "elite": (1, 2, 3.0), "between": (1, 1, 2.0), "after": (1, 2, 4.5)}


def test_quiet_listings_ignore_days_to_come(spark):
    listings = spark.createDataFrame([(b, b.upper(), 0 if b == "shut" else 1) for b in ("old", "new", "never", "future", "shut", "old")], "business_id string, name string, is_open long")
    reviews = spark.createDataFrame([(dt.datetime(2021, 1, 1, 23),)], "loaded_at timestamp")
    facts = spark.createDataFrame([("old", "20191231"), ("new", "20200103"), ("future", "20210102"), ("shut", "20100101")], "business_id string, date_id string")
    checkins = spark.createDataFrame([("old", "20200102"), ("new", "20190101")], "business_id string, date_id string")
    got = {tuple(r) for r in behaviour.quiet_listings(listings, reviews, facts, checkins).collect()}
    assert got == {("old", "OLD", "20191231", "20200102", 365), ("never", "NEVER", None, None, None), ("future", "FUTURE", None, None, None)}
