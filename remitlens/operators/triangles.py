"""Directed triangle (3-cycle) enumeration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_intersect, col, collect_list, explode

from remitlens.operators.graphs import join_vertex_attributes
from remitlens.operators.joins import materialize_lookup
from remitlens.sources.scratch import materialize


def find_directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each cycle `first` -> `second` -> `third` -> `first` once, given distinct edges.

    Adjacency lists contain only higher-degree neighbours, so hubs have short lists and no list is
    longer than sqrt(2 * edge count). Each cycle is found at the edge between its two lower-degree
    vertices by intersecting their lists, which avoids generating neighbour pairs.
    """
    non_loop_edges = edges.select("src", "dst").filter(col("src") != col("dst"))
    endpoints = non_loop_edges.select(explode(array("src", "dst")).alias("vertex"))
    degrees = endpoints.groupBy("vertex").count()
    is_ascending = array("src_count", "src") < array("dst_count", "dst")
    oriented = materialize(
        join_vertex_attributes(
            non_loop_edges, materialize_lookup(degrees), ["count"]
        ).select("src", "dst", is_ascending.alias("climbs"))
    )
    out_neighbours = oriented.filter("climbs").groupBy("src").agg(collect_list("dst"))
    in_neighbours = (
        oriented.filter(~col("climbs")).groupBy("dst").agg(collect_list("src"))
    )
    return (
        oriented.select(col("src").alias("first"), col("dst").alias("second"))
        .join(materialize(in_neighbours.toDF("first", "into_first")), "first")
        .join(materialize(out_neighbours.toDF("second", "out_of_second")), "second")
        .withColumn("third", explode(array_intersect("into_first", "out_of_second")))
        .select("first", "second", "third")
    )
