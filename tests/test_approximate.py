"""Test that sketches and samples stay within their error bounds of the exact results."""

import numpy as np
import pytest

from playcurve.operators.approximate import PERCENTILES, stratified_sample
from playcurve.plans import games, retention
from tests.support import assert_same_rows, run_duckdb_statement, collect_tuples


@pytest.fixture(params=["generated", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_approx_active_games_are_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in collect_tuples(run_duckdb_statement("exact_active_games", data_dir))
    }
    estimates = collect_tuples(games.approx_active_games(spark, data_dir))
    assert len(estimates) == len(exact)
    for genre_id, year, estimate in estimates:
        assert estimate == pytest.approx(exact.pop((genre_id, year)), rel=0.05, abs=2)


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    lifecycle_df = run_duckdb_statement("lifecycle_price_36m", data_dir).to_pandas()
    groups = lifecycle_df[np.isfinite(lifecycle_df.avg_players)].groupby(
        ["price_bucket", "months_since_release"]
    )
    exact = {
        key: np.sort(values) for key, values in groups.avg_players if len(values) >= 10
    }
    percentile_rows = collect_tuples(
        retention.approx_lifecycle_percentiles(spark, data_dir)
    )
    assert sorted(row[:2] for row in percentile_rows) == sorted(exact)
    for tier, age, n, *estimates in percentile_rows:
        assert n == len(exact[tier, age])
        for quantile, estimate in zip(PERCENTILES.values(), estimates):
            ranks = np.flatnonzero(exact[tier, age] == estimate) + 1
            assert np.abs(ranks - quantile * n).min() <= 1 + n / 100


def test_sample_is_representative_of_each_price_tier(spark, data_dir):
    population = run_duckdb_statement("review_peak_points", data_dir)
    sample = games.scatter_sample(spark, data_dir).toArrow()
    assert {row[:-1] for row in collect_tuples(sample)} <= set(
        collect_tuples(population)
    )
    sample_by_tier = sample.to_pandas().groupby("price_bucket")
    for tier, stratum_df in population.to_pandas().groupby("price_bucket"):
        sampled_df = sample_by_tier.get_group(tier)
        assert (
            sampled_df.appid.nunique() == len(sampled_df) == min(200, len(stratum_df))
        )
        assert np.allclose(sampled_df.weight, len(stratum_df) / len(sampled_df))
        for column in ("appid", "review_ratio", "lifetime_peak_players"):
            ecdfs = [
                np.searchsorted(np.sort(df[column]), stratum_df[column], "right")
                / len(df)
                for df in (sampled_df, stratum_df)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.2


def test_sample_is_independent_of_row_order(spark):
    ordered_df = spark.range(2000).selectExpr("id", "id % 3 AS tier")
    shuffled_df = ordered_df.orderBy(-ordered_df.id).repartition(5)
    assert_same_rows(
        *(stratified_sample(df, "tier", "id", 20) for df in (ordered_df, shuffled_df))
    )
