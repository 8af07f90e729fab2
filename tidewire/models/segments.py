"""Cluster producers into segments by emotion distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, count, count_if, lit

from tidewire.functions.emotions import EMOTIONS
from tidewire.workspace import checkpoint


def segment_origins(
    events: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each producer's 1-based k-means ``segment`` and its squared ``distance`` to the segment centroid.

    Producers are weighted equally, regardless of event count.
    """
    shares = (count_if(col("emotion") == emotion) / count("*") for emotion in EMOTIONS)
    profiles = checkpoint(
        events.groupBy("origin_id").agg(
            count("*").alias("events"), array(*shares).alias("mix")
        )
    )
    vectors = profiles.withColumn("features", array_to_vector("mix"))
    if profiles.isEmpty():
        predictions = vectors.withColumn("prediction", lit(0))
    else:
        predictions = (
            KMeans(k=num_segments, maxIter=50, seed=seed)
            .fit(vectors)
            .transform(vectors)
        )

    dims = range(len(EMOTIONS))
    centroids = predictions.groupBy("prediction").agg(
        array(*(avg(col("mix")[i]) for i in dims)).alias("centre")
    )
    squared_distance = sum((col("mix")[i] - col("centre")[i]) ** 2 for i in dims)
    # There is one centroid per segment, so the broadcast size is bounded.
    return predictions.join(broadcast(centroids), "prediction").select(
        "origin_id",
        "events",
        (col("prediction") + 1).alias("segment"),
        squared_distance.alias("distance"),
    )
