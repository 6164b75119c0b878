"""Tests for model accuracy on held-out data and for data leakage."""

import math
from pathlib import Path

import numpy as np
import pandas as pd

from fulmen.functions.times import MINUTE_NS
from fulmen.plans.models.flash_types import MEASURES, flash_type_clusters
from fulmen.plans.models.noise import noise_event_classifier
from fulmen.plans.models.nowcast import lightning_nowcast
from fulmen.plans.models.surrogate import lut_surrogate_model
from fulmen.sources.store import read_latest
from tests.samples import NAN, flash, ns, make_lut_pixel, rows_of, write_tables


def test_noise_classifier_meets_auc_threshold_on_held_out_events(
    spark, sample_dir, out_dir, reports
):
    scored = noise_event_classifier(spark, sample_dir, out_dir).toArrow().to_pandas()
    test_set = scored[scored.is_test]
    n_noise = test_set.is_noise.sum()
    n_lightning = (~test_set.is_noise).sum()
    auc = (
        test_set.score.rank()[test_set.is_noise].sum() - n_noise * (n_noise + 1) / 2
    ) / (n_noise * n_lightning)
    assert auc >= 0.85
    assert scored.score.between(0, 1).all() and Path(out_dir, "noise_model").exists()
    assert "Area under the ROC curve on the test events: 0." in reports.text


def test_noise_classifier_does_not_train_on_test_events_and_scores_malformed_windows(
    spark, tmp_path
):
    def make_event(day: str, centre_radiance: float, is_noise: int | None) -> dict:
        windows = {
            "pixel_radiance": [[0.0] * 3, [0.0, centre_radiance, 0.0], [0.0] * 3],
            "pixel_background_radiance": [[0.0] * 3] * 3,
        }
        return {
            "integration_start_time": ns(day),
            "stc_filter_probability": is_noise,
            **windows,
        }

    events = [make_event("2024-01-31", 99.0, 1), make_event("2024-01-31", 1.0, 0)] * 30
    events += [make_event("2024-02-01", 99.0, 0), make_event("2024-02-01", 1.0, 1)] * 90
    events += [
        make_event("2024-02-01", NAN, 0),
        make_event("2024-02-01", 1.0, 0) | {"pixel_radiance": None},
        make_event("2024-02-01", 1.0, None),
    ]
    scores = rows_of(
        noise_event_classifier(spark, write_tables(tmp_path, detector_events=events))
    )
    assert len(scores) == 242 and all(0 <= row[3] <= 1 for row in scores)
    assert (
        scores[60][1:3] == (True, False) and scores[60][3] > 0.8 > 0.2 > scores[61][3]
    )


def test_surrogate_generalizes_to_held_out_months(spark, sample_dir, reports):
    native_lut = pd.read_parquet(f"{sample_dir}/lut_native.parquet")
    native_lut = native_lut[
        np.cos(np.radians(native_lut.lat)) * np.cos(np.radians(native_lut.lon)) >= 0.5
    ]
    joined = native_lut.merge(
        lut_surrogate_model(spark, sample_dir).toArrow().to_pandas(),
        "outer",
        validate="1:1",
    )
    assert (
        len(joined) == len(native_lut)
        and (joined.is_test == (joined.month_no % 3 == 0)).all()
    )
    targets = {
        "dlon": joined.new_lon_ice - joined.lon,
        "dlat": joined.new_lat_ice - joined.lat,
        "dtime_ms": joined.temporal_shift,
    }
    for name, target in targets.items():
        assert np.isfinite(joined[f"pred_{name}"]).all()
        rmse = math.sqrt(
            ((joined[f"pred_{name}"] - target)[joined.is_test] ** 2).mean()
        )
        assert rmse <= 0.1 * target[joined.is_test].std()
    assert "Root mean squared errors on the test months" in reports.text


def test_surrogate_does_not_train_on_test_months_and_imputes_missing_shifts(
    spark, tmp_path
):
    positions = np.random.default_rng(1).uniform(-40, 40, (60, 2)).tolist()
    lut_rows = make_lut_pixel(-1, NAN, NAN) + make_lut_pixel(-2, 70.0, 0.0)
    for src_id, (lat, lon) in enumerate(positions):
        lut_rows += make_lut_pixel(
            src_id,
            lat,
            lon,
            NAN if src_id == 0 else lat / 100,
            lon / 100,
            120 + lat**2 / 100,
            [1, 2, 4, 7, 10],
        )
        lut_rows += make_lut_pixel(src_id, lat, lon, 50.0, 50.0, 50.0, [6])
    actual = rows_of(
        lut_surrogate_model(spark, write_tables(tmp_path, lut_native=lut_rows)).where(
            "is_test"
        )
    )
    np.testing.assert_allclose(
        [row[3:] for row in actual],
        [(lon / 100, lat / 100, 120 + lat**2 / 100) for lat, lon in positions],
        atol=1e-3,
    )


def test_flash_type_clusters_are_compact_converged_and_ordered_by_radiance(
    spark, sample_dir, out_dir
):
    flashes = pd.read_parquet(f"{sample_dir}/saved_flashes.parquet")
    measures = flashes[MEASURES]
    log_measures = np.log1p(
        flashes[(np.isfinite(measures) & (measures >= 0)).all(axis=1)]
        .groupby("flash_id")[MEASURES]
        .max()
    )
    features = (log_measures - log_measures.mean()) / log_measures.std(ddof=0)
    clustered = (
        flash_type_clusters(spark, sample_dir, out_dir)
        .toArrow()
        .to_pandas()
        .set_index("flash_id")
        .sort_index()
    )
    assert clustered.index.equals(features.index)

    centroids = features.groupby(clustered.flash_type).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.radiance.is_monotonic_increasing
    )
    np.testing.assert_allclose(
        clustered.distance,
        distances[np.arange(len(clustered)), clustered.flash_type],
        atol=1e-6,
    )
    assert (distances.argmin(axis=1) == clustered.flash_type).mean() >= 0.98
    assert (clustered.distance**2).sum() <= 0.27 * (features**2).sum().sum()
    assert read_latest(spark, out_dir, "flash_type_means").count() == 4


def test_flash_type_clusters_use_max_valid_measures_and_handle_constant_features(
    spark, tmp_path
):
    base_row = flash(0, **dict.fromkeys(MEASURES, 3))
    radiances = [
        (1, 1.0),
        (2, 0.0),
        (2, 50.0),
        (3, 900.0),
        (4, 40_000.0),
        (4, np.inf),
        (5, NAN),
        (6, -1.0),
        (7, None),
    ]
    rows = [
        base_row | {"flash_id": flash_id, "radiance": radiance}
        for flash_id, radiance in radiances
    ]
    result_df = flash_type_clusters(spark, write_tables(tmp_path, saved_flashes=rows))
    assert rows_of(result_df) == [
        (flash_id, flash_id - 1, 0.0) for flash_id in (1, 2, 3, 4)
    ]


def test_nowcast_outperforms_persistence_baseline(spark, large_sample_dir, reports):
    forecasts = lightning_nowcast(spark, large_sample_dir).toArrow().to_pandas()
    test_set = forecasts[forecasts.is_test]
    assert np.isfinite(forecasts.predicted).all() and (forecasts.predicted >= 0).all()
    errors = [
        ((prediction - test_set.n_next) ** 2).mean()
        for prediction in (test_set.predicted, test_set.n_now)
    ]
    assert errors[0] < errors[1]
    np.testing.assert_allclose(
        next(
            record.args for record in reports.records if "squared error" in record.msg
        ),
        errors,
    )


def test_nowcast_counts_distinct_flashes_and_has_no_lookahead_leakage(spark, tmp_path):
    def make_storm(day: str, latitude: float, counts: list[int]) -> list[dict]:
        return [
            flash(ns(day) + slot * 10 * MINUTE_NS, latitude, flash_id=k)
            for slot, n in enumerate(counts)
            for k in range(n)
        ]

    held_out_flashes = (
        make_storm("2023-09-01", 1.0, [2, 4, 30])
        + make_storm("2023-09-01", 2.0, [2, 4, 0, 1]) * 2
    )
    data_dir = write_tables(
        tmp_path,
        saved_flashes=make_storm("2023-05-01", 0.0, [1, 3, 6, 9, 7, 4, 2, 1] * 3)
        + held_out_flashes,
    )
    actual = rows_of(lightning_nowcast(spark, data_dir).where("is_test"))
    assert [row[4:6] for row in actual] == [
        (2, 4),
        (4, 30),
        (30, 0),
        (2, 4),
        (4, 0),
        (1, 0),
    ]
    assert actual[1][6] == actual[4][6]
    assert all(
        row[6] == row[4]
        for row in rows_of(lightning_nowcast(spark, data_dir, test_from="20230101"))
    )
