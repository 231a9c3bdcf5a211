"""Tests that models outperform their baselines on the holdout set without data leakage."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from boltgrid.functions.times import timestamp_literal
from boltgrid.models import flash_type, forecast, nowcast, radiance, suspect_quality
from boltgrid.models.centres import find_centres
from boltgrid.models.inputs import HOLDOUT_START, is_held_out
from boltgrid.models.linear import LinearModel
from boltgrid.queries import predictions
from boltgrid.sources.dataset import read_input
from tests.comparison import assert_same_rows, run_sql
from tests.rows import parse_timestamp, make_input_df, strike


@pytest.fixture
def strikes(spark, sample_dir):
    return read_input(spark, sample_dir, "strikes")


def filter_holdout(df):
    return df.where(is_held_out(HOLDOUT_START))


def assert_same_trained_weights(model, training_df, store):
    original_weights = LinearModel.load(store, model.MODEL_TABLE).weights
    model.train(training_df, store)
    for outcome, weights in LinearModel.load(store, model.MODEL_TABLE).weights.items():
        assert weights == pytest.approx(original_weights[outcome], abs=1e-6)


def test_flash_type_model_beats_baseline_without_leakage(strikes, store):
    evaluation = flash_type.train(strikes, store)
    rows = flash_type.classify(
        filter_holdout(strikes).dropna(subset="flash_type"), store
    ).collect()
    assert evaluation.model == pytest.approx(
        np.mean([-math.log(row[f"p_{row.flash_type.lower()}"]) for row in rows])
    )
    assert evaluation.model < 0.95 * evaluation.baseline
    assert store.history()[-1]["baseline"] == evaluation.baseline
    assert all(
        row[f"p_{row.predicted_type.lower()}"] == max(row.p_cg, row.p_ic, row.p_cc)
        for row in rows
    )
    assert_same_trained_weights(
        flash_type, strikes.where(~is_held_out(HOLDOUT_START)), store
    )


def test_suspect_quality_model_beats_baseline_without_leakage(strikes, store):
    evaluation = suspect_quality.train(strikes, store)
    scored_df = suspect_quality.score(
        filter_holdout(strikes).dropna(subset="quality_flag"), store
    )
    pdf = scored_df.select(
        "p_suspect", suspect_quality.is_suspect(), F.col("radiance").cast("double")
    ).toPandas()

    def compute_roc_auc(scores: pd.Series) -> float:
        positive_scores = scores[pdf.is_suspect].to_numpy()
        negative_scores = scores[~pdf.is_suspect].to_numpy()
        return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2

    assert evaluation.model == pytest.approx(compute_roc_auc(pdf.p_suspect), abs=1e-3)
    assert evaluation.baseline == pytest.approx(
        compute_roc_auc(-pdf.radiance.fillna(1e9)), abs=1e-3
    )
    assert evaluation.model > evaluation.baseline + 0.02
    assert_same_trained_weights(
        suspect_quality, strikes.where(~is_held_out(HOLDOUT_START)), store
    )


def test_radiance_model_beats_baseline_without_leakage(strikes, store):
    evaluation = radiance.train(strikes, store)
    rows = radiance.estimate(
        filter_holdout(strikes).dropna(subset="radiance"), store
    ).collect()
    assert evaluation.model == pytest.approx(
        np.mean([abs(row.estimated_radiance - float(row.radiance)) for row in rows])
    )
    assert evaluation.model < evaluation.baseline
    assert_same_trained_weights(
        radiance, strikes.where(~is_held_out(HOLDOUT_START)), store
    )


def test_nowcast_beats_baseline_without_leakage(strikes, store):
    activity_df = nowcast.cell_activity(strikes)
    evaluation = nowcast.train(activity_df, store)
    assert evaluation.rows > 1000 and evaluation.model < 0.7 * evaluation.baseline

    active_slot = (
        activity_df.where("struck_next and around > 0")
        .agg(F.max(F.unix_seconds("slot_start")))
        .first()[0]
    )
    cutoff = parse_timestamp("1970-01-01") + timedelta(
        seconds=active_slot, minutes=nowcast.SLOT_MINUTES
    )
    as_of_df = nowcast.cell_activity(strikes.where(~is_held_out(cutoff)))
    lookahead_df = activity_df.where(F.col("slot_start") < timestamp_literal(cutoff))
    assert_same_rows(
        *(
            nowcast.predict(df, store).drop("struck_next")
            for df in (as_of_df, lookahead_df)
        )
    )
    assert_same_trained_weights(
        nowcast,
        nowcast.cell_activity(strikes.where(~is_held_out(HOLDOUT_START))),
        store,
    )


def test_nowcast_rows_and_labels_match_sql_on_edge_cases(spark, awkward_dir):
    sql = """WITH cells AS (
        SELECT floor(4 * longitude)::INT AS cell_x, floor(4 * latitude)::INT AS cell_y,
            make_timestamptz(epoch_us(strike_time) // 900000000 * 900000000) AS slot_start, count(*) AS total_strikes
        FROM strikes WHERE strike_time >= '2026-01-01 00:00:00+00' GROUP BY ALL)
        SELECT *, coalesce(lead(epoch(slot_start)) OVER (PARTITION BY cell_x, cell_y ORDER BY slot_start)
            = epoch(slot_start) + 900, false) AS struck_next FROM cells"""
    predictions_df = predictions.cell_nowcast(spark, awkward_dir).where(
        "p_next between 0 and 1"
    )
    assert_same_rows(predictions_df.drop("p_next"), run_sql(sql, awkward_dir))


@pytest.mark.parametrize(
    ("query", "target", "sound"),
    [
        (
            predictions.flash_type_model,
            "flash_type",
            "abs(p_cg + p_ic + p_cc - 1) < 1e-12 and predicted_type is not null",
        ),
        (
            predictions.suspect_quality_model,
            "quality_flag",
            "p_suspect between 0 and 1",
        ),
        (
            predictions.radiance_imputation,
            "radiance",
            "estimated_radiance between 0 and 1e6",
        ),
    ],
    ids=["flash_type", "suspect_quality", "radiance"],
)
def test_recent_or_unlabelled_strikes_get_valid_scores_on_edge_cases(
    spark, awkward_dir, query, target, sound
):
    sql = f"SELECT event_id, strike_time FROM strikes WHERE strike_time >= '2026-01-01 00:00:00+00' OR {target} IS NULL"
    assert_same_rows(
        query(spark, awkward_dir).where(sound).select("event_id", "strike_time"),
        run_sql(sql, awkward_dir),
    )


def test_flash_type_probabilities_are_uniform_without_training_data(spark, store):
    holdout_only_df = make_input_df(spark, "strikes", [strike(time="2026-05-05")])
    assert flash_type.train(holdout_only_df, store).model == pytest.approx(math.log(3))


def test_monthly_forecast_beats_baseline_without_leakage(spark, sample_dir, strikes):
    forecast_df = predictions.monthly_count_forecast(spark, sample_dir)
    evaluation = forecast.evaluate(forecast_df)
    assert evaluation.model < 0.9 * evaluation.baseline
    yearly_count_sql = "SELECT count(*) AS n FROM strikes WHERE year(make_timestamp(epoch_us(strike_time))) = {}"
    totals = [
        run_sql(yearly_count_sql.format(year), sample_dir)["n"][0].as_py()
        for year in (2026, 2025)
    ]
    assert (
        list(
            forecast_df.agg(F.sum("actual_strikes"), F.sum("last_year_strikes")).first()
        )
        == totals
    )

    states_df = read_input(spark, sample_dir, "states")
    no_holdout_forecast_df = forecast.forecast_months(
        strikes.where(~is_held_out(HOLDOUT_START)), states_df, 2026
    )
    assert_same_rows(
        no_holdout_forecast_df.drop("actual_strikes"),
        forecast_df.drop("actual_strikes"),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_centroids_match_cluster_means_and_beat_fixed_grid(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    points = run_sql(
        "SELECT longitude::DOUBLE AS x, latitude::DOUBLE AS y FROM strikes", data_dir
    ).to_pandas()
    clusters = (
        predictions.activity_centres(spark, data_dir)
        .orderBy("centre_x", "centre_y")
        .toPandas()
    )
    centroids = clusters[["centre_x", "centre_y"]].to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)

    assert list(clusters.centre_no) == list(range(1, 13))
    assert list(clusters.total_strikes) == list(np.bincount(labels))
    assert list(clusters.sum_squared_distance) == pytest.approx(
        list(np.bincount(labels, squared_distances.min(axis=1)))
    )
    assert (
        np.linalg.norm(
            points.groupby(labels).mean().to_numpy() - centroids, axis=1
        ).max()
        <= 0.05
    )
    grid_cells = points.groupby(
        [np.digitize(points.x, [75, 83, 90]), np.digitize(points.y, [16, 26])]
    )
    assert (
        clusters.sum_squared_distance.sum()
        < ((points - grid_cells.transform("mean")) ** 2).to_numpy().sum()
    )


def test_each_distinct_point_is_a_centroid_when_fewer_than_k_even_within_one_cell(
    spark,
):
    rows = [strike(1, 80.000001, 20.1)] * 7 + [
        strike(2, 80.000002, 20.1),
        strike(3, 70, 10),
    ]
    clusters_df = find_centres(make_input_df(spark, "strikes", rows), 12)
    assert sorted(clusters_df.collect()) == [
        (1, 70, 10, 1, 0),
        (2, 80.000001, 20.1, 7, 0),
        (3, 80.000002, 20.1, 1, 0),
    ]
