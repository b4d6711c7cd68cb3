"""Grouping hotels: duplicate ids of one hotel, and market areas by location.

``hotel_duplicate_clusters`` finds the connected components of the graph in
which two directory ids are linked when some publication of each has the
same normalised name at the same geohash.  It never builds all pairs of a
group: ids are linked to their (name, geohash) group nodes and labels are
propagated as minima through those nodes, round by round, with pointer
jumping to shorten chains.  Each round is a few aggregates and joins and is
checkpointed to the shared folder, so lineage stays short however many
rounds the graph needs; the loop stops when no label changes.

``hotel_location_clusters`` assigns current hotels to market areas with
Spark ML's k-means on points of the unit sphere.
"""

from __future__ import annotations

import math
import re
import unicodedata

import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.functions.columns import as_column

_SPACES = re.compile(r"\s+")


@F.pandas_udf(T.StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    def key(s):
        if s is None:
            return None
        return unicodedata.normalize("NFC", _SPACES.sub(" ", s.strip())).lower()
    return names.map(key)


def name_key(name) -> Column:
    """A hotel name for matching: trimmed, inner white space single, Unicode NFC, lower case.

    Spark has no Unicode normalisation, so this small step runs as an
    Arrow-batched pandas function.
    """
    return _name_key_udf(as_column(name))


def connected_components(members: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Components of a bipartite membership graph of (id, grp) rows.

    Returns (id, component) where the component is the smallest id reachable
    through shared groups.  Ids without a group are not in the output.  Each
    round's labels are kept in memory for the next round and written as a
    reliable checkpoint every ``checkpoint_every`` rounds, so the lineage a
    lost executor would replay stays a few rounds long.
    """
    members = members.select("id", "grp").distinct()
    # Only groups holding two or more ids link anything; the rounds run on those alone.
    linking = (members.groupBy("grp").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
               .where(F.col("lo") != F.col("hi")).select("grp"))
    members = members.join(linking, "grp", "left_semi").checkpoint(eager=True)
    labels = members.select("id").distinct().withColumn("label", F.col("id")).persist()
    rounds = 0
    while True:
        group_min = (members.join(labels, "id").groupBy("grp")
                     .agg(F.min("label").alias("glabel")))
        proposed = (members.join(group_min, "grp").groupBy("id")
                    .agg(F.min("glabel").alias("proposed")))
        merged = (labels.join(proposed, "id", "left")
                  .select("id", F.least("label", F.coalesce("proposed", "label")).alias("label")))
        parent = merged.select(F.col("id").alias("label"), F.col("label").alias("jump"))
        jumped = (merged.join(parent, "label", "left")
                  .select("id", F.least("label", F.coalesce("jump", "label")).alias("label")))
        rounds += 1
        jumped = (jumped.checkpoint(eager=True) if rounds % checkpoint_every == 0
                  else jumped.persist())
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels.unpersist()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def hotel_duplicate_clusters(directory: DataFrame) -> DataFrame:
    """Per distinct directory id: the smallest id of its cluster and the cluster's size."""
    versions = directory.where(F.col("id").isNotNull())
    keyed = versions.select("id", name_key("name").alias("nk"), "geohash")
    members = (keyed.where(F.col("nk").isNotNull() & F.col("geohash").isNotNull())
               .select("id", F.struct("nk", "geohash").alias("grp")))
    components = connected_components(members)
    ids = versions.select("id").distinct()
    labelled = (ids.join(components, "id", "left")
                .select("id", F.coalesce("component", "id").alias("cluster_id")))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "cluster_id").select("id", "cluster_id", "size")


def hotel_location_clusters(current: DataFrame, k: int = 50, seed: int = 7,
                            max_iter: int = 40) -> DataFrame:
    """Assign each current hotel to one of ``k`` location clusters.

    Latitude and longitude become points on the unit sphere, so clusters
    respect distances across the date line and near the poles.  Hotels whose
    coordinates are unreadable keep a null cluster.  The fitted centres are
    returned as latitude and longitude with each hotel.
    """
    lat = F.col("latitude").try_cast("double")
    lon = F.col("longitude").try_cast("double")
    pts = current.select("id", "country", "city", lat.alias("lat"), lon.alias("lon"))
    ok = (F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    good = pts.where(ok).select(
        "id", "lat", "lon",
        (F.cos(F.radians("lat")) * F.cos(F.radians("lon"))).alias("x"),
        (F.cos(F.radians("lat")) * F.sin(F.radians("lon"))).alias("y"),
        F.sin(F.radians("lat")).alias("z"))
    vectors = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(good)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(vectors)
    assigned = model.transform(vectors).select("id", F.col("cluster").cast("int"))
    centres = model.clusterCenters()
    spark = current.sparkSession
    rows = []
    for i, (x, y, z) in enumerate(centres):
        rows.append((i, math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))))
    centre_df = spark.createDataFrame(rows, "cluster int, center_latitude double, center_longitude double")
    return (pts.join(assigned, "id", "left").join(F.broadcast(centre_df), "cluster", "left")
            .select("id", "country", "city", F.col("lat").alias("latitude"),
                    F.col("lon").alias("longitude"), "cluster", "center_latitude", "center_longitude"))
