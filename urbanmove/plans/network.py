"""Graph analyses of the bike-trip network, as iterative DataFrame jobs.

Edges are aggregated trip counts between stations, so the graph is bounded
by the station universe however many trips there are.  Each iteration is a
join of edges with the current node values and an aggregation by target;
lineage is cut with reliable checkpoints in the shared folder every few
iterations, so a lost executor recomputes at most those iterations.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanmove.functions.numbers import integer_id
from urbanmove.plans.jobs import Feeds
from urbanmove.plans.reports import quarter_facts
from urbanmove.sources import feeds as fd
from urbanmove.workspace import materialize

CHECKPOINT_EVERY = 10


def _keep(df: DataFrame, step: int) -> DataFrame:
    if step % CHECKPOINT_EVERY == 0:
        return materialize(df)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
                      max_iter: int = 300) -> DataFrame:
    """PageRank over weighted edges ``(src, dst, weight)``; ranks sum to 1.

    r(b) = (1-d)/N + d * (sum_a r(a) w(a,b)/out(a) + sum over dangling nodes r/N).
    Iterates until the L1 change is below ``tol``.
    """
    spark = edges.sparkSession
    nodes = materialize(edges.select(F.col("src").alias("id"))
                        .unionByName(edges.select(F.col("dst").alias("id"))).distinct())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "id int, rank double")
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    probs = materialize(edges.join(out, "src")
                        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")))
    flagged = materialize(nodes.join(out.select(F.col("src").alias("id"),
                                                F.lit(False).alias("dangling")), "id", "left")
                          .select("id", F.coalesce("dangling", F.lit(True)).alias("dangling")))
    ranks = flagged.select("id", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for step in range(1, max_iter + 1):
        contrib = (probs.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        new = _keep(flagged.join(contrib, "id", "left").select(
            "id", "dangling",
            (F.lit((1 - damping) / n) + F.lit(damping) * (
                F.coalesce("c", F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank")), step)
        stats = (new.join(ranks.select("id", F.col("rank").alias("old")), "id")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                      F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dm")).first())
        ranks.unpersist()
        ranks = new
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['delta']} after {max_iter} rounds")
    return ranks.select("id", "rank")


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Smallest member label per connected component.

    ``nodes``: ``(system, member)``; ``edges``: ``(system, a, b)``, either
    direction.  Each round every node takes the smallest label among itself
    and its neighbours, until no label changes.
    """
    both = (edges.select("system", "a", "b")
            .unionByName(edges.select("system", F.col("b").alias("a"), F.col("a").alias("b")))
            .distinct())
    both = materialize(both)
    labels = nodes.select("system", "member", F.col("member").alias("label"))
    for step in range(1, max_iter + 1):
        nbr = (both.join(labels.select("system", F.col("member").alias("a"), "label"),
                         ["system", "a"])
               .groupBy("system", F.col("b").alias("member"))
               .agg(F.min("label").alias("nl")))
        new = _keep(labels.join(nbr, ["system", "member"], "left").select(
            "system", "member", F.least("label", F.coalesce("nl", "label")).alias("label")), step)
        changed = (new.join(labels.select("system", "member", F.col("label").alias("old")),
                            ["system", "member"])
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels.unpersist()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"labels still change after {max_iter} rounds")
    return labels


def ny_trip_edges(ny_bike: DataFrame) -> DataFrame:
    """Distinct NY trips with both station ids integral, as weighted edges."""
    trips = ny_bike.select(*fd.NY_BIKE.columns).distinct()
    return (trips.select(integer_id(F.col("start_station_id")).alias("src"),
                         integer_id(F.col("end_station_id")).alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def station_components(bike: DataFrame, stations: DataFrame) -> DataFrame:
    """Connected components of station natural keys linked by bike facts."""
    keys = stations.select(F.col("id").alias("sid"), F.col("source_system_id").alias("system"),
                           F.col("source_system_object_id").alias("member"))
    s = keys.select(F.col("sid").alias("start_station_id"), "system", F.col("member").alias("a"))
    e = keys.select(F.col("sid").alias("end_station_id"), F.col("system").alias("system_b"),
                    F.col("member").alias("b"))
    edges = (bike.select("start_station_id", "end_station_id").distinct()
             .join(s, "start_station_id").join(e, "end_station_id")
             .where(F.col("system") == F.col("system_b")).select("system", "a", "b"))
    nodes = keys.select("system", "member").distinct()
    return connected_components(nodes, edges).select(
        F.col("system").alias("source_system_id"),
        F.col("member").alias("source_system_object_id"),
        F.col("label").alias("component_object_id"))


def station_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted PageRank of NY stations over the distinct trips of the feed."""
    edges = ny_trip_edges(Feeds.from_folder(spark, source_dir)["ny_bike"])
    return weighted_pagerank(edges).select(F.col("id").alias("station_id"), "rank")


def station_trip_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of stations linked by the quarter's bike facts."""
    q = quarter_facts(spark, source_dir)
    return station_components(q.bike, q.stations)
