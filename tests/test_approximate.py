"""Sketch-based reports against exact answers computed by brute force."""

import math

import pytest

from starmart.plans import analytics, profiling

from .compare import duck_rows

FOLDERS = ["sf_small", "odd_dir", "sf_tiny"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_cover_large_shares(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    got = {r["business_id"]: r["est_share"] for r in analytics.run_heavy_hitter_businesses(spark, source_dir).collect()}
    exact = dict(duck_rows(
        "SELECT business_id, count(*) / (SELECT count(*) FROM reviews) FROM reviews "
        "WHERE business_id IS NOT NULL GROUP BY business_id", source_dir))
    for key, share in exact.items():
        if share >= 0.01:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.005
        assert abs(est - exact[key]) <= 0.02 * exact[key]


@pytest.mark.parametrize("folder", FOLDERS)
def test_word_count_quantiles_within_rank_error(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    got = analytics.run_approx_word_count_quantiles(spark, source_dir).collect()
    words = {}
    for stars, wc in duck_rows(
            "SELECT stars, len(string_split(text, ' ')) FROM reviews "
            "WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL "
            "AND stars IS NOT NULL AND text IS NOT NULL", source_dir):
        words.setdefault(stars, []).append(wc)
    assert {r["stars"] for r in got} == set(words)
    for r in got:
        values = sorted(words[r["stars"]])
        n = len(values)
        assert r["n_reviews"] == n
        for q, v in ((0.5, r["median_words"]), (0.9, r["p90_words"])):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_reviewers_by_month(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    got = {r["year_month"]: (r["n_reviews"], r["n_users_approx"])
           for r in analytics.run_approx_distinct_reviewers_by_month(spark, source_dir).collect()}
    exact = {ym: (n, u) for ym, n, u in duck_rows(
        "SELECT substr(date, 1, 4) || substr(date, 6, 2), count(*), count(DISTINCT user_id) FROM reviews "
        "WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL "
        "GROUP BY 1", source_dir)}
    assert set(got) == set(exact)
    for ym, (n, users) in exact.items():
        assert got[ym][0] == n
        if users <= 100:
            assert got[ym][1] == users
        else:
            assert abs(got[ym][1] - users) <= 0.05 * users


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_approx_profile_close_to_exact(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    exact = {(t, c): (nd, nn) for t, c, nd, nn in
             duck_rows("SELECT table_name, column_name, n_distinct, n_non_null FROM ("
                       + profiling.PROFILE_CARDINALITY_SQL + ")", source_dir)}
    got = profiling.run_approx_profile_cardinality(spark, source_dir).collect()
    assert {(r["table_name"], r["column_name"]) for r in got} == set(exact)
    for r in got:
        nd, nn = exact[(r["table_name"], r["column_name"])]
        assert r["n_non_null"] == nn
        if nd <= 100:
            assert r["n_distinct_approx"] == nd
        else:
            assert abs(r["n_distinct_approx"] - nd) <= 0.05 * nd
        if nn == 0:
            assert r["ratio_pct_approx"] is None
        else:
            assert r["ratio_pct_approx"] == pytest.approx(100.0 * r["n_distinct_approx"] / nn)
