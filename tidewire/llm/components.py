"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tidewire.llm.frames import stored
from tidewire.workspace import materialize


@stored
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the edges (``a``, ``b``).

    Each iteration labels every node with the minimum of itself and its neighbours, then contracts nodes with the
    same label, until no edges remain. The ordering alternates between node id, which collapses stars in one
    iteration, and a reseeded hash, which shortens any chain by a constant factor. Each component is labelled with
    the id of one of its nodes. The input is read more than once.
    """
    label_history = []
    for iteration in count():
        symmetric_edges = edges.select(
            inline(array(_edge_struct("a", "b"), _edge_struct("b", "a")))
        )
        min_endpoint = F.min(
            least(_ranked_endpoint("a", iteration), _ranked_endpoint("b", iteration))
        )
        labels = materialize(
            symmetric_edges.groupBy(col("a").alias("node")).agg(
                min_endpoint["id"].alias("component")
            )
        )
        label_history.append(labels)
        edges = materialize(_contract_edges(edges, labels))
        if edges.isEmpty():
            break

    components = label_history.pop()
    for labels in reversed(label_history):
        joined = labels.join(components.toDF("component", "later"), "component", "left")
        components = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    return components


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = (
        edges.join(labels.toDF("a", "x"), "a")
        .join(labels.toDF("b", "y"), "b")
        .where(col("x") != col("y"))
    )
    return relabelled.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()


def _edge_struct(src_col: str, dst_col: str) -> Column:
    return struct(col(src_col).alias("a"), col(dst_col).alias("b"))


def _ranked_endpoint(endpoint_col: str, iteration: int) -> Column:
    rank = (
        xxhash64(lit(iteration), endpoint_col) if iteration % 2 else col(endpoint_col)
    )
    return struct(rank.alias("rank"), col(endpoint_col).alias("id"))
