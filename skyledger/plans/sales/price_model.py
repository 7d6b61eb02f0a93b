"""Sale price model for imputing missing prices and detecting outliers.

The log price is modeled as a yearly trend plus additive effects for town, property type and street.
Street cardinality grows with the data, so the effects are tables that are fitted by aggregation
and applied by joins, rather than a coefficient vector on a single machine.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import plain_name
from skyledger.operators.joins import lookup_join
from skyledger.sources.tables import read_table
from skyledger.workspace import materialize

DEFAULT_SCORE_FROM = date(2023, 1, 1)

# (features, prior weight) for each effect, in fitting order. To avoid overfitting small groups, the
# effect is shrunk as if the group had that many additional sales with zero residual.
EFFECTS = ((("town",), 1), (("type", "is_new"), 1), (("street",), 4))

# Clip log prices to this many standard deviations from the mean to handle nominal prices and typos.
OUTLIER_DEVIATIONS = 3

# The trend is extrapolated this many years beyond the training data, then held constant.
MAX_EXTRAPOLATION_YEARS = 3


@dataclass(frozen=True)
class PriceModel:
    """A fitted log-price trend and one table of ``effect`` values per feature group."""

    trend: Column
    effects: tuple[DataFrame, ...]

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_price``, null only if untrained. Unseen categories have zero effect."""
        df = _with_features(sales).withColumn("fitted", self.trend)
        for effect_table in self.effects:
            df = _add_effect(df, effect_table)
        return df.select(*sales.columns, F.exp("fitted").alias("predicted_price"))


def fit_price_model(sales: DataFrame) -> PriceModel:
    """Fit the trend, then fit each effect in turn to the remaining residuals."""
    df = _with_features(sales.where((F.col("price") > 0) & F.isnotnull("sale_date")))
    log_price = F.log("price")
    mean, stddev = df.agg(F.avg(log_price), F.stddev_pop(log_price)).first()
    if mean is None:
        return PriceModel(F.lit(None).cast("double"), ())

    max_deviation = OUTLIER_DEVIATIONS * stddev
    df = df.withColumn(
        "target", _clamp(log_price, mean - max_deviation, mean + max_deviation)
    )
    trend = _fit_trend(df)
    df = df.withColumn("fitted", trend)
    effects = []
    for features, prior_weight in EFFECTS:
        effect = F.sum(F.col("target") - F.col("fitted")) / (
            F.count("*") + prior_weight
        )
        groups = df.groupBy(*(f"feature_{name}" for name in features))
        effects.append(materialize(groups.agg(effect.alias("effect")), "price_effect"))
        df = _add_effect(df, effects[-1])
    return PriceModel(trend, tuple(effects))


def _with_features(sales: DataFrame) -> DataFrame:
    text_features = {
        f"feature_{name}": plain_name(name) for name in ("town", "type", "street")
    }
    return sales.withColumns({**text_features, "feature_is_new": F.col("is_new")})


def _fit_trend(df: DataFrame) -> Column:
    year = F.year("sale_date")
    slope, mean_target, mean_year, min_year, max_year = df.agg(
        F.regr_slope("target", year),
        F.avg("target"),
        F.avg(year),
        F.min(year),
        F.max(year),
    ).first()
    if min_year == max_year:
        return F.lit(mean_target)
    clamped_year = _clamp(
        year, min_year - MAX_EXTRAPOLATION_YEARS, max_year + MAX_EXTRAPOLATION_YEARS
    )
    return mean_target + slope * F.when(
        year.isNotNull(), clamped_year - mean_year
    ).otherwise(0)


def _add_effect(df: DataFrame, effect_table: DataFrame) -> DataFrame:
    joined = lookup_join(df, effect_table, effect_table.drop("effect").columns, "left")
    return joined.withColumn("fitted", F.col("fitted") + F.zeroifnull("effect")).drop(
        "effect"
    )


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return F.greatest(F.lit(lower), F.least(value, F.lit(upper)))


def sale_price_model(
    spark: SparkSession, data_dir: str, score_from: date = DEFAULT_SCORE_FROM
) -> DataFrame:
    """Train on sales before ``score_from`` and predict prices for sales on or after it."""
    sales = read_table(spark, data_dir, "price_paid")
    in_training_set = F.col("sale_date") < score_from
    predictions = fit_price_model(sales.where(in_training_set)).predict(
        sales.where(~in_training_set)
    )
    return predictions.select("sale_id", "price", "predicted_price")
