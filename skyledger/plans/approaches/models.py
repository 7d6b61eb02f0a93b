"""Hazard classification, clustering and anomaly detection on size, velocity and distance."""

from datetime import date
from itertools import product

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import is_positive_finite
from skyledger.operators.kmeans import fit_centroids, nearest_centroid
from skyledger.schemas import (
    DATE,
    DIAMETER_MAX,
    DISTANCE,
    HAZARDOUS,
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    VELOCITY,
)
from skyledger.sources.tables import read_table
from skyledger.workspace import cached, materialize

DEFAULT_SCORE_FROM = date(2024, 3, 1)
NUM_CLUSTERS = 5

# These span orders of magnitude, so they are log-transformed for clustering and anomaly scoring.
FEATURE_MEASURES = (DIAMETER_MAX, VELOCITY, DISTANCE)

# Chi-squared critical value (3 degrees of freedom), exceeded by 0.1% of normally distributed points.
ANOMALY_THRESHOLD = 16.27

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12

# Classifier features are binned on a log scale, with each bin about 6% wide.
_BINS_PER_LOG_UNIT = 16

# Sentinel for a missing or invalid measure. It is below all real bins, so a tree can split it off.
_MISSING_BIN = -100_000.0

_MIN_LEAF_FRACTION = 0.001


def predict_hazard_probabilities(
    training_df: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    """Train a random forest on the four measures and predict hazard probabilities for ``scoring_df``.

    Training rows are aggregated in one pass into a count per combination of bins. The forest is
    fitted on these weighted combinations, whose number barely grows with the table size.
    """
    bins = F.array(*map(_log_bin, MEASURE_COLUMNS))
    label = F.col(HAZARDOUS).cast("double").alias("label")
    counts = (
        training_df.dropna(subset=HAZARDOUS)
        .groupBy(bins.alias("levels"), label)
        .count()
    )
    counts = materialize(counts, "training_counts")

    min_label, max_label = counts.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return scoring_df.select(
            *KEY_COLUMNS, HAZARDOUS, F.lit(min_label or 0.0).alias("hazard_probability")
        )

    # Each training instance represents many rows, so the minimum leaf size is set by weight.
    classifier = RandomForestClassifier(
        weightCol="count",
        numTrees=12,
        maxDepth=6,
        minWeightFractionPerNode=_MIN_LEAF_FRACTION,
        featureSubsetStrategy="3",
        bootstrap=False,
        seed=1,
    )
    model = classifier.fit(
        counts.withColumn("features", array_to_vector(F.col("levels")))
    )
    predictions = model.transform(
        scoring_df.withColumn("features", array_to_vector(bins))
    )
    probability = vector_to_array(F.col("probability"))[1]
    return predictions.select(
        *KEY_COLUMNS, HAZARDOUS, probability.alias("hazard_probability")
    )


def cluster_approaches(
    approaches: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster approaches with valid measures using k-means on standardised log features."""
    features = _build_log_features(approaches).dropna()
    row_count, means, covariance = _compute_moments(features)
    if row_count < 2:
        return features.select(*KEY_COLUMNS, F.lit(0).alias("cluster"))

    stddevs = np.sqrt(np.diag(covariance)).tolist()
    standardised = {
        measure: (F.col(measure) - mean) / stddev if stddev else F.lit(0.0)
        for measure, mean, stddev in zip(FEATURE_MEASURES, means, stddevs)
    }
    features = features.withColumns(standardised)
    with cached(features):
        centroids = fit_centroids(features, KEY_COLUMNS, FEATURE_MEASURES, num_clusters)
    return features.select(
        *KEY_COLUMNS,
        nearest_centroid(FEATURE_MEASURES, centroids)["cluster"].alias("cluster"),
    )


def compute_anomaly_scores(approaches: DataFrame) -> DataFrame:
    """Score each approach by its squared Mahalanobis distance from the mean in log space.

    The score is null for rows with invalid measures, and for all rows if the covariance is singular.
    """
    features = _build_log_features(approaches)
    score = _squared_mahalanobis(*_compute_moments(features.dropna()))
    return features.select(
        *KEY_COLUMNS,
        score.alias("score"),
        (score > ANOMALY_THRESHOLD).alias("is_unusual"),
    )


def _log_bin(measure: str) -> Column:
    bin_index = F.rint(F.log(measure) * _BINS_PER_LOG_UNIT)
    return F.when(is_positive_finite(measure), bin_index).otherwise(_MISSING_BIN)


def _build_log_features(approaches: DataFrame) -> DataFrame:
    is_valid = is_positive_finite(*FEATURE_MEASURES)
    return approaches.select(
        *KEY_COLUMNS, *(F.when(is_valid, F.log(m)).alias(m) for m in FEATURE_MEASURES)
    )


def _compute_moments(features: DataFrame) -> tuple[int, list[float], np.ndarray]:
    """Compute the row count, mean vector and sample covariance matrix in one pass."""
    row_count, means, has_variance, covariances = features.agg(
        F.count("*"),
        F.array(*map(F.avg, FEATURE_MEASURES)),
        F.array(*(F.min(measure) < F.max(measure) for measure in FEATURE_MEASURES)),
        F.array(*(F.covar_samp(a, b) for a, b in product(FEATURE_MEASURES, repeat=2))),
    ).first()
    # Merging partial aggregates can leave a constant column with a variance just above zero.
    non_constant_mask = np.logical_and.outer(has_variance, has_variance).astype(bool)
    return (
        row_count,
        means,
        np.array(covariances, dtype=float).reshape(non_constant_mask.shape)
        * non_constant_mask,
    )


def _squared_mahalanobis(
    row_count: int, means: list[float], covariance: np.ndarray
) -> Column:
    null_score = F.lit(None).cast("double")
    if row_count <= len(means) or not np.diag(covariance).all():
        return null_score
    stddevs = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return null_score

    whitening_matrix = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    centred = [F.col(measure) - mean for measure, mean in zip(FEATURE_MEASURES, means)]
    whitened = [
        sum(x * w for x, w in zip(centred, weights))
        for weights in whitening_matrix.tolist()
    ]
    return sum(coordinate * coordinate for coordinate in whitened)


def hazard_classifier(
    spark: SparkSession, data_dir: str, score_from: date = DEFAULT_SCORE_FROM
) -> DataFrame:
    """Train on the approaches before ``score_from`` and score the rest, labelled or not."""
    approaches = read_table(spark, data_dir, "asteroids")
    is_training = F.col(DATE) < score_from
    return predict_hazard_probabilities(
        approaches.where(is_training), approaches.where(~is_training)
    )


def approach_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored approaches into five clusters by size, velocity and distance."""
    return cluster_approaches(read_table(spark, data_dir, "asteroids"))


def approach_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each stored approach from its size, velocity and distance."""
    return compute_anomaly_scores(read_table(spark, data_dir, "asteroids"))
