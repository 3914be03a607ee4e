"""Tests for the models against reference implementations and for accuracy on the holdout month."""

from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from meterlake.models import (
    anomalies,
    clipping,
    forecast,
    predictions,
    prices,
    queries,
    segments,
)
from meterlake.models.effects import fit_additive
from meterlake.schema import (
    AMOUNT,
    DISTANCE,
    DROPOFF,
    MONTH,
    PASSENGERS,
    PICKUP,
    ROUTE_COLUMNS,
    VENDOR,
)
from meterlake.sources.tables import load_trips
from meterlake.statements import with_shared_ctes
from tests.odd_tables import INF, NAN
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    select,
    trip,
    make_trips_df,
    collect_tuples,
)

MAY = date(2023, 5, 1)
PLAUSIBLE_TIME = "duration_seconds BETWEEN 60 AND 10800"
PLAUSIBLE_DISTANCE = "trip_distance > 0 AND trip_distance <= 100"
PLAUSIBLE_AMOUNT = "total_amount > 0 AND total_amount <= 500"


def select_trips(data_dir, *conditions):
    where = " AND ".join(["true", *conditions])
    sql = f"SELECT *, duration_seconds / 60 AS minutes FROM valid_trips WHERE {where}"
    return select(sql, data_dir)


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def exact_sigma_clip(amounts):
    """Compute reference statistics for iterative 3-sigma clipping using exact rational arithmetic."""
    retained, iterations = [Fraction(amount) for amount in amounts], 0
    while True:
        mean = sum(retained) / len(retained)
        threshold = 9 * sum((amount - mean) ** 2 for amount in retained) / len(retained)
        inliers = [amount for amount in retained if (amount - mean) ** 2 <= threshold]
        if len(inliers) == len(retained):
            stats = map(float, (mean, min(retained), max(retained)))
            return (*stats, len(retained), len(amounts) - len(retained), iterations)
        retained, iterations = inliers, iterations + 1


def test_clipped_monthly_means_match_reference(spark, any_dir):
    trips_by_month = select_trips(any_dir, "isfinite(total_amount)").groupby(MONTH)

    assert_same_rows(
        collect_tuples(queries.clipped_monthly_amount(spark, any_dir)),
        [
            (month, *exact_sigma_clip(trips.total_amount))
            for month, trips in trips_by_month
        ],
    )


def test_clipping_is_exact_for_constant_extreme_and_boundary_amounts(spark):
    typical = [10 + n / 7 for n in range(60)]
    monthly_amounts = [
        [0.1] * 30,
        [0.1] * 9 + [0.7],
        [0.1] * 10 + [0.7],
        [*typical, 45.0, 1e15, 1.7e308, -1.7e308],
        [1e12 + amount for amount in [*typical, 45.0]],
        [1e-300 * amount for amount in [*typical, 45.0]],
        [*typical, *(10.0**power for power in range(2, 30))],
    ]
    rows = [
        trip(f"2023-0{m}-01", amount=a)
        for m, amounts in enumerate(monthly_amounts, 1)
        for a in amounts
    ]

    assert_same_rows(
        collect_tuples(
            clipping.sigma_clipped_means(
                make_trips_df(spark, [*rows, trip(amount=NAN)])
            )
        ),
        [
            (date(2023, m, 1), *exact_sigma_clip(amounts))
            for m, amounts in enumerate(monthly_amounts, 1)
        ],
    )


def test_price_rates_match_numpy_least_squares(spark, any_dir):
    plausible_trips = select_trips(
        any_dir, PLAUSIBLE_TIME, PLAUSIBLE_DISTANCE, PLAUSIBLE_AMOUNT
    )
    expected = []
    for month, trips in plausible_trips.groupby(MONTH):
        features = np.column_stack(
            [np.ones(len(trips)), trips.trip_distance, trips.minutes]
        )
        coefficients = np.linalg.lstsq(features, trips.total_amount)[0]
        rmse = root_mean_square(features @ coefficients - trips.total_amount)
        expected.append((month, len(trips), *coefficients.tolist(), rmse))

    assert_same_rows(
        collect_tuples(queries.amount_regression(spark, any_dir)), expected
    )


def test_price_rates_are_null_for_rank_deficient_fit(spark):
    rows = [trip("2023-01-01")]
    rows += [trip("2023-02-01", minutes=n, distance=0.1, amount=n) for n in range(1, 9)]
    rows += [
        trip("2023-03-01", minutes=n, distance=n / 10, amount=n * n)
        for n in range(1, 9)
    ]
    rows += [
        trip(minutes=m, distance=d, amount=3 + 2 * d + m / 2)
        for m in (5, 9)
        for d in (1, 4)
    ]

    *singular_fits, exact_fit = collect_tuples(
        prices.fit_price_rates(make_trips_df(spark, rows).repartition(3))
    )

    assert [row[1:] for row in singular_fits] == [
        (n, None, None, None, None) for n in (1, 8, 8)
    ]
    assert exact_fit[1:] == pytest.approx((4, 3, 2, 0.5, 0), abs=1e-6)


def test_route_adjusted_means_match_alternating_least_squares(spark, any_dir):
    trips = select_trips(
        any_dir, "isfinite(total_amount)", *(f"{c} IS NOT NULL" for c in ROUTE_COLUMNS)
    )
    months, month_idx = np.unique(trips[MONTH], return_inverse=True)
    route_idx = trips.groupby(list(ROUTE_COLUMNS)).ngroup().to_numpy()
    amounts = trips.total_amount.to_numpy()
    counts = np.bincount(month_idx)
    raw_means = month_effects = np.bincount(month_idx, amounts) / counts
    for _ in range(3000):
        route_effects = np.bincount(
            route_idx, amounts - month_effects[month_idx]
        ) / np.bincount(route_idx)
        month_effects = (
            np.bincount(month_idx, amounts - route_effects[route_idx]) / counts
        )
    adjusted_means = month_effects + route_effects[route_idx].sum() / max(len(trips), 1)

    assert_same_rows(
        collect_tuples(queries.route_adjusted_monthly_amount(spark, any_dir)),
        zip(months, counts.tolist(), raw_means.tolist(), adjusted_means.tolist()),
    )


def test_route_mix_shift_does_not_change_adjusted_mean(spark):
    def make_trips(day, num_short, num_long):
        return [trip(day, amount=10.0)] * num_short + [
            trip(day, amount=50.0, route=(1, 9))
        ] * num_long

    trips = make_trips_df(
        spark, make_trips("2023-01-01", 3, 1) + make_trips("2023-04-01", 1, 3)
    )

    assert_same_rows(
        collect_tuples(prices.route_adjusted_means(trips)),
        [(date(2023, 1, 1), 4, 20.0, 30.0), (date(2023, 4, 1), 4, 40.0, 30.0)],
    )


def test_months_with_disjoint_routes_preserve_overall_mean(spark):
    trips = make_trips_df(
        spark, [trip("2023-01-01", amount=10.0), trip(amount=30.0, route=(3, 4))]
    )

    adjusted_means = collect_tuples(
        prices.route_adjusted_means(trips), "adjusted_average"
    )

    assert np.mean(adjusted_means) == pytest.approx(20)


def test_predicts_in_range_duration_for_every_plausible_holdout_trip(spark, any_dir):
    predicted_df = queries.trip_duration_prediction(spark, any_dir)
    expected_sql = f"""SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance,
                     duration_seconds / 60 AS actual_minutes
              FROM valid_trips
              WHERE pickup_month = '{MAY}' AND {PLAUSIBLE_TIME} AND {PLAUSIBLE_DISTANCE}"""

    valid_df = predicted_df.where("predicted_minutes BETWEEN 1 AND 180").drop(
        "predicted_minutes"
    )
    assert_matches_sql(valid_df, with_shared_ctes(expected_sql), any_dir)


@pytest.mark.parametrize("data", ["sample_dir", "tiny_dir"])
def test_duration_mae_is_at_most_half_of_median_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    training = select_trips(
        data_dir, f"{MONTH} < '{MAY}'", PLAUSIBLE_TIME, PLAUSIBLE_DISTANCE
    )
    holdout = queries.trip_duration_prediction(spark, data_dir).toPandas()

    mae = (holdout.predicted_minutes - holdout.actual_minutes).abs().mean()
    assert (
        mae <= 0.5 * (training.minutes.median() - holdout.actual_minutes).abs().mean()
    )


def test_imputation_preserves_known_passenger_counts_and_fills_missing(spark, any_dir):
    imputed_df = queries.passenger_count_imputation(spark, any_dir)
    expected_sql = f"""SELECT VendorID, tpep_pickup_datetime, PULocationID, passenger_count
              FROM valid_trips WHERE pickup_month = '{MAY}'"""
    fill_expr = f"if(abs({PASSENGERS}) < 1e308, {PASSENGERS}, predicted_count)"

    valid_df = imputed_df.where(
        f"predicted_count BETWEEN 0 AND 20 AND filled_count = {fill_expr}"
    )
    passthrough_df = valid_df.drop("predicted_count", "filled_count")
    assert_matches_sql(passthrough_df, with_shared_ctes(expected_sql), any_dir)


@pytest.mark.parametrize(("data", "ratio"), [("sample_dir", 0.99), ("tiny_dir", 1.03)])
def test_passenger_rmse_matches_or_beats_mean_baseline(spark, request, data, ratio):
    data_dir = request.getfixturevalue(data)
    training_mean = select_trips(data_dir, f"{MONTH} < '{MAY}'").passenger_count.mean()
    holdout = (
        queries.passenger_count_imputation(spark, data_dir)
        .dropna(subset=PASSENGERS)
        .toPandas()
    )

    rmse = root_mean_square(holdout.predicted_count - holdout.passenger_count)
    assert rmse <= ratio * root_mean_square(training_mean - holdout.passenger_count)


def test_imputation_uses_all_training_rows_and_ignores_unseen_levels(spark):
    def make_april_trip(zone, passengers, vendor=1):
        return trip(
            "2023-04-12 08:00", passengers=passengers, vendor=vendor, route=(zone, 1)
        )

    rare_trips = [make_april_trip(zone, 30.0, vendor=2) for zone in range(2, 12)]
    training_df = make_trips_df(spark, [make_april_trip(1, 1.0)] * 990 + rare_trips)
    replicated_df = training_df.selectExpr(
        "*", "explode(sequence(1, 1000)) AS copy"
    ).drop("copy")
    levels = [(1, 1), (2, 2), (34, 1026), (-30, None)]
    holdout_df = make_trips_df(
        spark, [trip(vendor=vendor, route=(zone, 1)) for vendor, zone in levels]
    )

    imputed_df = predictions.impute_passengers(replicated_df.union(holdout_df), MAY)

    predicted = dict(collect_tuples(imputed_df, VENDOR, "predicted_count"))
    assert [predicted[1], predicted[2]] == pytest.approx([1, 30], rel=0.01)
    assert predicted[34] == predicted[-30]


def test_predictions_fall_back_to_defaults_without_training_data(spark):
    trips = make_trips_df(spark, [trip(passengers=None, route=(None, None))])

    assert predictions.predict_durations(trips, MAY).first().predicted_minutes > 0
    assert predictions.impute_passengers(trips, MAY).first().filled_count == 1.0


def test_additive_model_predicts_global_mean_for_unseen_level(spark):
    training_df = spark.range(100_000).selectExpr(
        "if(id < 1000, id % 50, NULL) zone", "id < 1000 AS rare"
    )

    model = fit_additive(
        training_df, expr("if(rare, 5, 1)"), [col("zone")], prior_rows=1, fallback=0
    )

    predicted_df = spark.sql("VALUES (7), (NULL), (50) AS probes(zone)").select(
        model.prediction()
    )
    assert [row[0] for row in predicted_df.collect()] == pytest.approx(
        [4.8, 1, 1.04], rel=0.01
    )


def test_holdout_data_does_not_leak_into_predictions(spark, tiny_dir):
    trips = load_trips(spark, tiny_dir, DISTANCE, *ROUTE_COLUMNS)
    perturbed_df = trips.where(f"{MONTH} = DATE '{MAY}'").selectExpr(
        f"* EXCEPT ({PASSENGERS}, {DROPOFF})",
        f"9D AS {PASSENGERS}",
        f"{PICKUP} + INTERVAL 3 HOURS AS {DROPOFF}",
    )

    def collect_predictions(df):
        results = (
            predictions.predict_durations(df, MAY).selectExpr(
                "round(predicted_minutes, 7)"
            ),
            predictions.impute_passengers(df, MAY).selectExpr(
                "round(predicted_count, 7)"
            ),
            forecast.forecast_demand(
                df, queries.TRAINING_PERIOD, queries.HOLDOUT_PERIOD
            ).drop("actual_trips"),
        )
        return [set(collect_tuples(result)) for result in results]

    for before, after in zip(
        collect_predictions(trips), collect_predictions(trips.unionByName(perturbed_df))
    ):
        assert before and before <= after


@pytest.mark.parametrize("data", ["sample_dir", "tiny_dir", "odd_dir"])
def test_forecast_rmse_matches_or_beats_hour_of_week_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trips = select_trips(data_dir)
    hours = pd.date_range("2023-01-01", "2023-06-01", freq="h", inclusive="left")
    hourly_counts = pd.crosstab(trips[PICKUP].dt.floor("h"), trips[VENDOR]).reindex(
        hours, fill_value=0
    )
    training = hourly_counts[:"2023-04-30"]
    holdout = hourly_counts["2023-05-01":]
    weekly_profile = training.groupby(
        [training.index.dayofweek, training.index.hour]
    ).mean()
    baseline = weekly_profile.loc[
        list(zip(holdout.index.dayofweek, holdout.index.hour))
    ].to_numpy()

    result = queries.hourly_demand_forecast(spark, data_dir).toPandas()
    result = result.pivot(index="hour_start", columns=VENDOR)

    assert list(result.index) == list(holdout.index)
    assert np.array_equal(result.actual_trips, holdout)
    assert (result.forecast_trips >= 0).all(axis=None)
    rmse = root_mean_square(result.forecast_trips.to_numpy() - holdout.to_numpy())
    assert rmse <= 1.05 * root_mean_square(baseline - holdout.to_numpy())


def test_forecast_excludes_vendors_without_training_data(spark):
    trips = make_trips_df(spark, [trip("2023-04-30 23:59", vendor=1), trip(vendor=2)])

    result = forecast.forecast_demand(
        trips, queries.TRAINING_PERIOD, queries.HOLDOUT_PERIOD
    )

    assert collect_tuples(result, VENDOR, "actual_trips") == [(1, 0)] * 744


def assert_segments_fit(result, points):
    rows = collect_tuples(result)
    centroids = np.array([row[1:3] for row in rows])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)

    assert [row[0] for row in rows] == list(
        range(1, min(len(np.unique(points, axis=0)), 5) + 1)
    )
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    for index, (_, *centroid, trip_count) in enumerate(rows):
        assert trip_count == (labels == index).sum() > 0
        assert np.linalg.norm(points[labels == index].mean(axis=0) - centroid) <= 0.05
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.14 * ((points - points.mean(axis=0)) ** 2).sum() + 1e-20
    )


@pytest.mark.parametrize("data", ["sample_dir", "tiny_dir", "odd_dir"])
def test_trip_segments_fit_each_dataset(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trips = select_trips(data_dir, PLAUSIBLE_TIME, PLAUSIBLE_AMOUNT)

    points = np.log(trips[["minutes", AMOUNT]].to_numpy())
    assert_segments_fit(queries.trip_segments(spark, data_dir), points)


@pytest.mark.parametrize(
    "amounts",
    [[10.0] * 7, [1e-300, 10.0, 10.0, 500.0], [10 + n / 1e6 for n in range(20)]],
    ids=["all alike", "three kinds", "all in one cell of the grid"],
)
def test_segment_count_drops_only_with_too_few_distinct_points(spark, amounts):
    trips = make_trips_df(spark, [trip(amount=amount) for amount in amounts])

    assert_segments_fit(
        segments.segment_trips(trips), np.log([(10, a) for a in amounts])
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.trip_segments,
        queries.hourly_demand_forecast,
        queries.trip_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_anomaly_model_flags_only_implausible_trips(spark, sample_dir):
    trips = load_trips(spark, sample_dir, DISTANCE)
    model = anomalies.fit_normal_trip_model(trips.where(f"{MONTH} < DATE '{MAY}'"))
    cases = [
        (15, 2.7, 21.0, None),
        (15, 2.7, -21.0, None),
        (15, None, 21.0, None),
        (55, 18.0, 85.0, None),
        (4, 0.5, 85.0, "amount"),
        (15, 2.7, 0.0, "amount"),
        (15, 2.7, NAN, "amount"),
        (1400, 2.7, 21.0, "duration"),
        (30, 0.0, 45.0, "distance"),
        (15, INF, 21.0, "distance"),
    ]
    case_trips = [
        trip(
            datetime(2023, 5, 1) + timedelta(hours=n),
            minutes,
            amount,
            distance=distance,
        )
        for n, (minutes, distance, amount, _) in enumerate(cases)
    ]

    case_scores = (
        anomalies.score_trips(make_trips_df(spark, case_trips), model)
        .orderBy(PICKUP)
        .collect()
    )
    holdout_scores = anomalies.score_trips(
        trips.where(f"{MONTH} = DATE '{MAY}'"), model
    ).toPandas()

    assert [row.oddest_value for row in case_scores] == [case[-1] for case in cases]
    assert [row.is_anomaly for row in case_scores] == [
        case[-1] is not None for case in cases
    ]
    assert 0 < holdout_scores.is_anomaly.mean() < 0.03


def test_every_valid_trip_has_finite_anomaly_score(spark, odd_dir):
    scores = queries.trip_anomaly_scores(spark, odd_dir).toPandas().anomaly_score

    assert len(scores) == len(select_trips(odd_dir))
    assert np.isfinite(scores).all() and (scores >= 0).all()
