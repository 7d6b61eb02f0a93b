"""Test the models on held-out data and against NumPy reference calculations."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators.kmeans import fit_centroids
from skyledger.plans.approaches import models
from skyledger.plans.sales.price_model import fit_price_model, sale_price_model
from skyledger.schemas import HAZARDOUS, KEY_COLUMNS
from skyledger.session import session_settings
from skyledger.sources.tables import read_table
from skyledger.workspace import save
from tests.helpers import INF, NAN, approach, table


@pytest.fixture(scope="module")
def approaches(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.1", "asteroids")


def collect_log_points(approaches, result_df):
    """Return the result joined to its input, the log features of valid rows, and the validity mask."""
    joined_pdf = result_df.join(approaches, list(KEY_COLUMNS)).toPandas()
    features = joined_pdf[list(models.FEATURE_MEASURES)].to_numpy()
    valid_mask = (np.isfinite(features) & (features > 0)).all(axis=1)
    return joined_pdf, np.log(features[valid_mask]), valid_mask


def make_points_df(spark, points):
    rows = [approach(n, large=a, speed=b, km=c) for n, (a, b, c) in enumerate(points)]
    return table(spark, "asteroids", rows)


def get_output_row_counts(plan):
    """Yield the output row count of each operator in an executed plan that reports one."""
    if (metric := plan.metrics().get("numOutputRows")).isDefined():
        yield metric.get().value()
    for child_index in range(plan.children().size()):
        yield from get_output_row_counts(plan.children().apply(child_index))


def generate_scattered_points(spark, num_points, num_partitions):
    ids_df = spark.range(num_points, numPartitions=num_partitions)
    return ids_df.selectExpr("id", "double(id * id % 101) AS x", "double(id % 37) AS y")


def test_hazard_classifier_has_high_auc_on_held_out_approaches(spark, data_root):
    scored_pdf = models.hazard_classifier(spark, f"{data_root}/sf0.01").toPandas()
    assert scored_pdf.hazard_probability.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna()
    probabilities = labeled_pdf.hazard_probability.to_numpy()
    labels = labeled_pdf[HAZARDOUS].to_numpy(bool)
    auc = (np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1) / 2
    assert auc > 0.85


@pytest.mark.parametrize(
    "flags, share", [([], 0), ([None], 0), ([False], 0), ([True, None], 1)]
)
def test_hazard_probability_falls_back_to_base_rate_without_both_classes(
    spark, flags, share
):
    train_df = table(spark, "asteroids", [approach(flag=flag) for flag in flags])
    scored_df = models.predict_hazard_probabilities(
        train_df, table(spark, "asteroids", [approach()])
    )
    assert scored_df.first().hazard_probability == share


def test_hazard_classifier_separates_classes_with_low_cardinality_features(spark):
    rows = [approach(n, flag=n % 8 >= 4, large=1.0 + n % 8) for n in range(4000)]
    approaches = table(spark, "asteroids", rows)
    scored_pdf = models.predict_hazard_probabilities(approaches, approaches).toPandas()
    probabilities = scored_pdf.groupby(HAZARDOUS).hazard_probability
    assert probabilities.max()[False] < 0.5 < probabilities.min()[True]


def test_invalid_features_get_a_probability_independent_of_the_label(spark):
    train_rows = [
        approach(n, flag=n > 20, small=n / 2, large=float(n)) for n in range(40)
    ]
    test_rows = [
        approach(1, "a", flag, None, NAN, 0.0, INF) for flag in (True, False, None)
    ]
    scored_df = models.predict_hazard_probabilities(
        *(table(spark, "asteroids", r) for r in (train_rows, test_rows))
    )
    [probability] = {row.hazard_probability for row in scored_df.collect()}
    assert 0 <= probability <= 1


def test_clusters_are_compact_converged_and_independent_of_partitioning(approaches):
    clusters_df = models.cluster_approaches(approaches)
    joined_pdf, points, valid_mask = collect_log_points(approaches, clusters_df)
    assert (
        valid_mask.all()
        and len(joined_pdf)
        == collect_log_points(approaches, approaches.select(*KEY_COLUMNS))[2].sum()
    )
    points, labels = (points - points.mean(axis=0)) / points.std(
        axis=0
    ), joined_pdf.cluster.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()
    assert (
        models.cluster_approaches(approaches.repartition(5))
        .exceptAll(clusters_df)
        .isEmpty()
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_rare_points_among_many_duplicates_get_their_own_clusters(
    spark, tmp_path, distinct
):
    points = [(1.0, 0.1, 7.0)] * 30_000 + [
        (1.0 + n, 0.1, 7.0) for n in range(1, distinct)
    ]
    approaches = save(make_points_df(spark, points), str(tmp_path))
    cluster_sizes = (
        models.cluster_approaches(approaches).groupBy("cluster").count().collect()
    )
    assert sorted(size for _, size in cluster_sizes) == [1] * (distinct - 1) + [30_000]


def test_kmeans_intermediate_row_counts_do_not_exceed_input_size(spark, monkeypatch):
    points_df = generate_scattered_points(spark, 2000, 2)
    original_collect = type(points_df).collect
    max_row_counts = []

    def collect_spy(df):
        rows = original_collect(df)
        max_row_counts.append(
            max(get_output_row_counts(df._jdf.queryExecution().executedPlan()))
        )
        return rows

    monkeypatch.setattr(type(points_df), "collect", collect_spy)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(fit_centroids(points_df, ["id"], ["x", "y"], 3)) == 3
    assert set(max_row_counts) == {2000}


def test_centroids_are_independent_of_partitioning_and_arrow_batch_size(spark):
    expected = fit_centroids(
        generate_scattered_points(spark, 200, 1), ["id"], ["x", "y"], 3
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert (
            fit_centroids(
                generate_scattered_points(spark, 200, 3), ["id"], ["x", "y"], 3
            )
            == expected
        )


def test_anomaly_scores_are_scale_invariant_squared_mahalanobis_distances(approaches):
    rescaled_df = approaches.withColumn(
        "miss_distance_km", F.col("miss_distance_km") * 1000
    )
    joined_pdf, points, valid_mask = collect_log_points(
        approaches, models.compute_anomaly_scores(rescaled_df)
    )
    deviations = points - points.mean(axis=0)
    expected = (deviations @ np.linalg.inv(np.cov(points.T)) * deviations).sum(axis=1)
    assert len(joined_pdf) == approaches.count()
    np.testing.assert_allclose(joined_pdf.score[valid_mask], expected, rtol=1e-8)
    assert (joined_pdf.is_unusual[valid_mask] == (expected > 16.27)).all()
    assert joined_pdf[~valid_mask][["score", "is_unusual"]].isna().all(axis=None)


@pytest.mark.parametrize(
    "count, third",
    [(3, lambda a, b: a + b), (50, lambda a, b: 0.1), (50, lambda a, b: a * b)],
    ids=["too few", "constant", "dependent"],
)
def test_anomaly_scores_are_null_when_covariance_is_singular(spark, count, third):
    rng = random.Random(7)
    pairs = [(rng.uniform(1, 9), rng.uniform(1, 9)) for _ in range(count)]
    points_df = make_points_df(spark, [(a, b, third(a, b)) for a, b in pairs])
    for num_partitions in (1, 2, 3, 7):
        scores_df = models.compute_anomaly_scores(points_df.repartition(num_partitions))
        assert [row[2:] for row in scores_df.collect()] == [(None, None)] * count


def test_price_model_halves_the_error_of_the_geometric_mean_baseline(spark, data_root):
    sales_df = read_table(spark, f"{data_root}/sf0.01", "price_paid")
    is_holdout = F.col("sale_date") >= date(2023, 1, 1)
    baseline = sales_df.where(~is_holdout).agg(F.avg(F.log("price"))).first()[0]
    predictions = sale_price_model(spark, f"{data_root}/sf0.01").collect()
    assert len(predictions) == sales_df.where(is_holdout).count()
    assert all(0 < row.predicted_price < INF for row in predictions)
    log_prices = [
        (math.log(row.price), math.log(row.predicted_price))
        for row in predictions
        if row.price
    ]
    error = sum(abs(actual - predicted) for actual, predicted in log_prices)
    assert error < 0.5 * sum(abs(actual - baseline) for actual, _ in log_prices)


@pytest.mark.parametrize(
    "prices, expected", [([], None), ([0, None], None), ([500], 500)]
)
def test_price_model_handles_empty_or_minimal_training_data(spark, prices, expected):
    train_rows = [
        (1, date(2020, 1, 1), price, "flat", True, "s", "t") for price in prices
    ]
    test_rows = [(2, date(9999, 1, 1), None, None, None, None, None)] * 2
    model = fit_price_model(table(spark, "price_paid", train_rows))
    predictions = model.predict(table(spark, "price_paid", test_rows)).collect()
    assert [row.predicted_price for row in predictions] == pytest.approx([expected] * 2)
