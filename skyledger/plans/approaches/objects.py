"""Object-level aggregations and entity resolution; an object can have several ids and names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import finite, is_finite
from skyledger.functions.text import designation
from skyledger.operators.components import connected_components
from skyledger.operators.joins import band_join, lookup_join
from skyledger.schemas import (
    DATE,
    DIAMETER_MAX,
    DISTANCE,
    HAZARDOUS,
    ID,
    KEY_COLUMNS,
    NAME,
    VELOCITY,
)
from skyledger.sources.tables import read_table
from skyledger.workspace import materialize

DUPLICATE_TOLERANCE_KM = 10.0
DUPLICATE_TOLERANCE_KM_SEC = 0.00001


def build_catalogue(approaches: DataFrame) -> DataFrame:
    """Return one row per id with its latest name, dates, hazard status, size and closest approach."""
    closest = F.min(F.when(is_finite(DISTANCE), F.struct(DISTANCE, DATE)))
    return approaches.groupBy(ID).agg(
        F.max_by(NAME, F.when(F.isnotnull(NAME), F.col(DATE))).alias("latest_name"),
        F.count("*").alias("approach_count"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.bool_or(HAZARDOUS).alias("ever_hazardous"),
        F.max(finite(DIAMETER_MAX)).alias("max_diameter_km"),
        closest[DISTANCE].alias("closest_km"),
        closest[DATE].alias("closest_date"),
    )


def passes(approaches: DataFrame) -> DataFrame:
    """Return one row per object and run of consecutive dates (gaps and islands).

    The table key allows one row per object per day, which bounds the size of each window partition.
    """
    object_window = Window.partitionBy(ID)
    # The date minus the row number is constant across consecutive dates.
    island_id = F.unix_date(DATE) - F.row_number().over(object_window.orderBy(DATE))
    islands = (
        approaches.withColumn("run", island_id)
        .groupBy(ID, "run")
        .agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.min(finite(DISTANCE)).alias("closest_km"),
        )
    )
    previous_end = F.lag("last_date").over(object_window.orderBy("first_date"))
    gap_days = F.datediff("first_date", previous_end)
    return islands.withColumn("days_since_previous", gap_days).drop("run")


def find_near_duplicate_pairs(
    approaches: DataFrame,
    tolerance_km: float = DUPLICATE_TOLERANCE_KM,
    tolerance_km_sec: float = DUPLICATE_TOLERANCE_KM_SEC,
) -> DataFrame:
    """Find id pairs whose approaches share a date and match within distance and velocity tolerances."""
    valid_df = approaches.where(is_finite(DISTANCE, VELOCITY)).select(
        *KEY_COLUMNS, DISTANCE, VELOCITY
    )
    pairs = band_join(
        valid_df, valid_df, [DATE], {DISTANCE: tolerance_km, VELOCITY: tolerance_km_sec}
    )
    a, b = F.col("a"), F.col("b")
    return pairs.where(a[ID] < b[ID]).select(
        DATE,
        a[ID].alias("id_a"),
        b[ID].alias("id_b"),
        F.abs(a[DISTANCE] - b[DISTANCE]).alias("distance_gap_km"),
        F.abs(a[VELOCITY] - b[VELOCITY]).alias("velocity_gap_km_sec"),
    )


def resolve_identity_groups(object_names: DataFrame) -> DataFrame:
    """Group ids connected by shared designations; ``group_id`` is the group's minimum id."""
    designations = object_names.dropna(subset=ID).select(
        ID, designation(NAME).alias("designation")
    )
    designations = materialize(designations.distinct(), "designations")
    non_null_df = designations.where(F.isnotnull("designation"))
    # Link each id to its designation's minimum id to connect them without generating all pairs.
    anchors = non_null_df.groupBy("designation").agg(
        F.min(ID).alias("anchor"), F.max(ID).alias("other")
    )
    shared_designations = anchors.where(F.col("anchor") != F.col("other"))
    edges = lookup_join(non_null_df, shared_designations, ["designation"]).select(
        ID, "anchor"
    )

    components = connected_components(edges).toDF(ID, "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = designations.select(ID).distinct().join(components, ID, "left")
    members = members.withColumn("group_id", F.coalesce("group_id", ID))
    return lookup_join(members, group_sizes, ["group_id"], "left").fillna(
        1, ["group_size"]
    )


def object_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue of all objects in the stored table."""
    return build_catalogue(read_table(spark, data_dir, "asteroids"))


def approach_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's passes and the number of days between them."""
    return passes(read_table(spark, data_dir, "asteroids"))


def twin_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicates where the same physical approach is stored under two ids."""
    return find_near_duplicate_pairs(read_table(spark, data_dir, "asteroids"))


def object_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids in the stored table and load batches that refer to the same object."""
    stored = read_table(spark, data_dir, "asteroids").select(ID, NAME)
    incoming = read_table(spark, data_dir, "approach_loads").select(ID, NAME)
    return resolve_identity_groups(stored.union(incoming))
