"""Clustering jobs over the ``points`` table and point files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering as cl
from quarry.sources.tables import read_table
from quarry.session import cut_lineage, tidy, work_path

# Coordinates per point in each point set.
DATASET_DIMS = {"bands": 2, "rings": 2, "blobs3d": 3}


def usable_points(points: DataFrame) -> DataFrame:
    """``points`` with ``usable``: whether all coordinates are finite and as many as their set has."""
    dims = F.create_map(*[F.lit(x) for item in DATASET_DIMS.items() for x in item])
    finite = F.forall("coords", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return points.withColumn("usable", F.coalesce(finite & (F.size("coords") == dims[F.col("dataset")]), F.lit(False)))


def dataset_points(
    spark: SparkSession, data_dir: str, dataset: str, dim: int, sample_only: bool
) -> DataFrame:
    """``(point_id, coords)`` of one point set, with exactly ``dim`` finite coordinates."""
    pts = usable_points(read_table(spark, data_dir, "points")).where(
        F.col("usable") & (F.col("dataset") == dataset) & (F.size("coords") == dim)
    )
    if sample_only:
        pts = pts.where(F.col("in_sample"))
    return pts.select("point_id", "coords")


def point_distances_job(spark: SparkSession, data_dir: str, r: float = 0.1) -> DataFrame:
    """Distances of all pairs of 'bands' sample points at most ``r`` apart."""
    return cl.pairs_within(dataset_points(spark, data_dir, "bands", 2, True), r, 2)


def single_linkage_job(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Single-linkage clusters of the 'rings' sample into ``k`` clusters."""
    return cl.single_linkage(dataset_points(spark, data_dir, "rings", 2, True), k, 2)


def linkage_cut_job(spark: SparkSession, data_dir: str, d: float = 1.0) -> DataFrame:
    """Clusters of the 'bands' sample linked by distances of at most ``d``."""
    return cl.linkage_cut(dataset_points(spark, data_dir, "bands", 2, True), d, 2)


def linkage_heights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge heights of single linkage on the 'bands' sample."""
    return cl.linkage_heights(dataset_points(spark, data_dir, "bands", 2, True), 2)


def cure_rings_job(
    spark: SparkSession, data_dir: str, k: int = 2, n: int = 4, alpha: float = 0.2
) -> DataFrame:
    """CURE on the 'rings' set: cluster its sample, label every 2-D row."""
    sample = dataset_points(spark, data_dir, "rings", 2, True)
    full = dataset_points(spark, data_dir, "rings", 2, False)
    labels, _, _ = cl.cure(full, sample, k, n, alpha, 2)
    return labels.select("point_id", F.col("cluster_id").cast("int"), "distance")


def quarantined_points(points: DataFrame) -> DataFrame:
    """Rows with null or non-finite coordinates or a coordinate count other than their set's."""
    return usable_points(points).where("not usable").drop("usable")


def cure_all_sets(points: DataFrame, k: int, n: int, alpha: float) -> DataFrame:
    """CURE on every point set separately: ``(point_id, dataset, cluster_id, distance)``."""
    valid = cut_lineage(usable_points(points).where("usable").select("point_id", "dataset", "coords", "in_sample"))
    out = None
    for dataset in sorted(r[0] for r in valid.select("dataset").distinct().collect()):
        dim = DATASET_DIMS[dataset]
        full = valid.where(F.col("dataset") == dataset).select("point_id", "coords")
        sample = valid.where((F.col("dataset") == dataset) & F.col("in_sample")).select(
            "point_id", "coords"
        )
        if sample.limit(1).count() == 0:
            continue
        labels, _, _ = cl.cure(full, sample, k, n, alpha, dim)
        part = labels.select(
            "point_id", F.lit(dataset).alias("dataset"), F.col("cluster_id").cast("int"), "distance"
        )
        out = part if out is None else out.unionByName(part)
    return out


@tidy
def points_cure_job(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    n: int = 4,
    alpha: float = 0.2,
    out_dir: str | None = None,
) -> DataFrame:
    """CURE on every set of the points table; writes the quarantine and the labelled points."""
    out_dir = out_dir or work_path(spark, "points_cure")
    points = read_table(spark, data_dir, "points")
    quarantined_points(points).write.parquet(f"{out_dir}/quarantine")
    cure_all_sets(points, k, n, alpha).write.parquet(f"{out_dir}/labels")
    return spark.read.parquet(f"{out_dir}/labels")


def cluster_profile_job(
    spark: SparkSession, data_dir: str, k: int = 3, n: int = 4, alpha: float = 0.2
) -> DataFrame:
    """Size, centroid and spread of every cluster after labelling every point set."""
    labels = points_cure_job(spark, data_dir, k, n, alpha)
    points = read_table(spark, data_dir, "points").select("point_id", "coords")
    joined = labels.join(points, "point_id")
    max_dim = max(DATASET_DIMS.values())
    per = joined.groupBy("dataset", "cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.max(F.size("coords")).alias("_dim"),
        *[F.avg(F.get(F.col("coords"), d)).alias(f"_m{d}") for d in range(max_dim)],
        F.max("distance").alias("max_distance"),
    )
    centroid = F.slice(F.array(*[F.col(f"_m{d}") for d in range(max_dim)]), 1, F.col("_dim"))
    return per.select("dataset", "cluster_id", "n_points", centroid.alias("centroid"), "max_distance")


def isolated_points_job(
    spark: SparkSession, data_dir: str, r: float = 2.0, m: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Points with fewer than ``m`` others of their set within ``r``, which can each take up a cluster.

    Writes the quarantined rows, the isolated points and the cleaned point sets without either.
    """
    out_dir = out_dir or work_path(spark, "isolated_points")
    points = read_table(spark, data_dir, "points")
    quarantined_points(points).write.parquet(f"{out_dir}/quarantine")
    usable = usable_points(points).where("usable").drop("usable")
    found = None
    for dataset, dim in DATASET_DIMS.items():
        own = cl.isolated_points(usable.where(F.col("dataset") == dataset), r, m, dim)
        own = own.select("point_id", F.lit(dataset).alias("dataset"), "neighbours")
        found = own if found is None else found.unionByName(own)
    found.write.parquet(f"{out_dir}/isolated")
    isolated = spark.read.parquet(f"{out_dir}/isolated")
    usable.join(isolated, ["point_id", "dataset"], "left_anti").select(*points.columns).write.parquet(
        f"{out_dir}/cleaned"
    )
    return isolated


@tidy
def density_clusters_job(
    spark: SparkSession, data_dir: str, r: float = 1.0, m: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Clusters of every point set by density, when nobody knows how many there are; noise has no cluster.

    Writes the quarantined rows and the labelled points.
    """
    out_dir = out_dir or work_path(spark, "density_clusters")
    points = read_table(spark, data_dir, "points")
    quarantined_points(points).write.parquet(f"{out_dir}/quarantine")
    usable = cut_lineage(usable_points(points).where("usable").select("point_id", "dataset", "coords"))
    found = None
    for dataset, dim in DATASET_DIMS.items():
        own = cl.density_clusters(usable.where(F.col("dataset") == dataset), r, m, dim)
        own = own.select("point_id", F.lit(dataset).alias("dataset"), "cluster_id", "is_core")
        found = own if found is None else found.unionByName(own)
    found.write.parquet(f"{out_dir}/labels")
    return spark.read.parquet(f"{out_dir}/labels")


def sample_gaps_job(spark: SparkSession, data_dir: str, r: float = 1.0) -> DataFrame:
    """``(point_id, dataset, coords)`` of the points without any sample point of their set within ``r``.

    Clustering sees only the sample, so a cluster that lies in such a gap goes unnoticed. Many points
    here mean that the sample should be larger.
    """
    usable = usable_points(read_table(spark, data_dir, "points")).where("usable")
    found = None
    for dataset, dim in DATASET_DIMS.items():
        own = usable.where(F.col("dataset") == dataset).select("point_id", "dataset", "coords", "in_sample")
        apart = cl.points_apart(own.where("not in_sample"), own.where("in_sample"), r, dim).drop("in_sample")
        found = apart if found is None else found.unionByName(apart)
    return found
