"""Cluster hosts by the distribution of their log lines across syslog facilities."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import exprs
from vigilake.operators.joins import skew_safe_join
from vigilake.operators.ordered import running_aggregate
from vigilake.schemas import struct
from vigilake.storage.scratch import materialize


def cluster_hosts(
    logs: DataFrame, k: int = 5, min_lines: int = 20, seed: int = 7
) -> DataFrame:
    """Return each host's ``cluster_no`` and its ``distance`` from the cluster centroid.

    A profile is each facility's share of the host's lines. k-means runs on the distinct profiles,
    weighted by host count. No cluster is empty unless there are fewer than ``k`` profiles.
    """
    counts = materialize(
        logs.where("computer IS NOT NULL AND facility IS NOT NULL")
        .groupBy("computer", "facility")
        .agg(F.expr("count(*) AS facility_lines"))
    )
    facilities = counts.select("facility").distinct()
    hosts = materialize(
        _build_host_profiles(counts, facilities).where(f"lines >= {min_lines}")
    )
    profiles = hosts.groupBy("profile").agg(F.expr("count(*) AS hosts"))
    k = profiles.limit(k).count()
    if k > 1:
        clusters = _assign_clusters(profiles, facilities.count(), k, seed)
        assignments = skew_safe_join(hosts, clusters, ["profile"])
    else:
        assignments = hosts.selectExpr("*", "0 AS cluster_no")
    return _with_distances(counts, assignments.drop("profile"))


def _build_host_profiles(counts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Build each host's sparse profile of line shares, with one feature index per facility."""
    facility_index = running_aggregate(
        facilities.selectExpr(
            "facility", "0 AS space", "hash(facility) AS lot", "1L AS axis"
        ),
        ["space"],
        ["lot", "facility"],
        "shiftright(lot, 22)",
        {"axis": "sum"},
    )
    sparse_counts = (
        "array_sort(collect_list(struct(axis - 1 AS axis, facility_lines))) AS used"
    )
    shares = "transform(used, u -> struct(u.axis AS axis, u.facility_lines / lines AS share))"
    return (
        skew_safe_join(counts, facility_index, ["facility"])
        .groupBy("computer")
        .agg(*exprs("sum(facility_lines) AS lines", sparse_counts))
        .selectExpr("computer", "lines", f"{shares} AS profile")
    )


def _assign_clusters(profiles: DataFrame, dims: int, k: int, seed: int) -> DataFrame:
    # Parsing the serialized form is the only way to build a sparse vector without a Python UDF.
    sparse = f"struct(0 AS type, {dims} AS size, profile.axis AS indices, profile.share AS values)"
    vector = F.from_json(
        F.expr(f"to_json(struct({sparse} AS v))"), struct(v=VectorUDT())
    )
    features = profiles.withColumn("features", vector["v"])
    model = KMeans(k=k, seed=seed, weightCol="hosts", predictionCol="cluster_no").fit(
        features
    )
    assignments = materialize(model.transform(features).select("profile", "cluster_no"))
    return fill_empty_clusters(assignments, k)


def fill_empty_clusters(assignments: DataFrame, k: int) -> DataFrame:
    """Reassign one profile from the largest cluster to each cluster that k-means left empty."""
    while True:
        sizes = (
            assignments.groupBy("cluster_no").agg(F.expr("count(*) AS size")).collect()
        )
        empty_ids = set(range(k)) - {row.cluster_no for row in sizes}
        if not empty_ids:
            return assignments
        largest_id = max(sizes, key=lambda row: row.size).cluster_no
        profile = (
            assignments.where(f"cluster_no = {largest_id}")
            .agg(F.max("profile"))
            .scalar()
        )
        new_id = F.when(F.col("profile") == profile, min(empty_ids)).otherwise(
            F.col("cluster_no")
        )
        assignments = materialize(assignments.withColumn("cluster_no", new_id))


def _with_distances(counts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add each host's exact Euclidean distance to its centroid without densifying the profiles."""
    shares = skew_safe_join(counts, hosts, ["computer"]).selectExpr(
        "*", "facility_lines / lines AS share"
    )
    sums = materialize(
        shares.groupBy("cluster_no", "facility").agg(F.expr("sum(share) AS total"))
    )
    # Each host's shares sum to one, so a cluster's shares sum to its number of hosts.
    cluster_stats = sums.groupBy("cluster_no").agg(
        *exprs(
            "round(sum(total)) AS size",
            "sum(total * total) AS squares",
            "count(*) AS used",
        )
    )
    unused_sq = "if(count(*) = used, 0, greatest(squares - sum(total * total), 0) / (size * size))"
    return (
        skew_safe_join(
            shares, sums.join(cluster_stats, "cluster_no"), ["cluster_no", "facility"]
        )
        .groupBy("computer", "lines", "cluster_no", "size", "squares", "used")
        .agg(
            F.expr(f"sqrt(sum(pow(share - total / size, 2)) + {unused_sq}) AS distance")
        )
        .drop("size", "squares", "used")
    )
