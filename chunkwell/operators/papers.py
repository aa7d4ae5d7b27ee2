"""Paper-level operators: embeddings, nearest neighbours, and clustering into themes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.operators.components import connected_components
from chunkwell.operators.nearest import nearest
from chunkwell.operators.skew import lookup_join
from chunkwell.operators.vector_sums import sum_unit_vectors
from chunkwell.runtime import truncate_lineage
from chunkwell.settings import DISTANCE_THRESHOLD, EMBEDDING_DIM, PAPER_KEY, TOP_K


def paper_vectors(records: DataFrame, dimension: int = EMBEDDING_DIM) -> DataFrame:
    """Sum each paper's record unit vectors into its ``embedding``. The result is materialized, as it is read often."""
    chunks = records.select("collection_name", "metadata.doc_id", "embedding").filter(
        F.col("doc_id").isNotNull()
    )
    return truncate_lineage(
        sum_unit_vectors(chunks, PAPER_KEY, dimension).withColumnRenamed(
            "total", "embedding"
        )
    )


def papers_as_records(papers: DataFrame) -> DataFrame:
    """Convert papers to the record schema, so that an index can be built over them."""
    return papers.withColumns(
        {"id": F.col("doc_id"), "metadata": F.struct("doc_id")}
    ).drop("doc_id")


def nearest_papers(
    papers: DataFrame, k: int = TOP_K, dimension: int = EMBEDDING_DIM
) -> DataFrame:
    """Return each paper's ``k`` nearest other papers in the same collection, including its duplicates.

    Identical vectors are queried once, and since ties go to the lower id, only their first ``k + 1``
    papers are candidates, so duplicates add almost no cost. The search is exact, but prunes clusters
    using an angular bound, so its cost is quadratic in the number of distinct vectors per cluster.
    If the papers do not form clusters, use the ``neighbours`` of an index over ``papers_as_records``.
    """
    vector_key = ["collection_name", "_vector"]
    hashed = papers.withColumn(
        "_vector",
        F.concat_ws(":", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")),
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*vector_key).orderBy("doc_id")
    )
    candidates = truncate_lineage(
        hashed.withColumn("_copy", duplicate_rank).filter(F.col("_copy") <= k + 1)
    )
    hits = nearest(
        candidates.filter("_copy = 1").select(*vector_key, "embedding"),
        candidates.select(
            "collection_name", F.col("doc_id").alias("related_doc_id"), "embedding"
        ),
        query_key=vector_key,
        record_key=["related_doc_id"],
        scope=["collection_name"],
        k=k + 1,
        dimension=dimension,
        may_broadcast=False,
    )
    sorted_hits = F.sort_array(
        F.collect_list(F.struct("distance", "related_doc_id"))
    ).alias("_hits")
    hits_by_vector = truncate_lineage(hits.groupBy(*vector_key).agg(sorted_hits))
    neighbours = F.slice(
        F.filter("_hits", lambda hit: hit["related_doc_id"] != F.col("doc_id")), 1, k
    )
    return (
        lookup_join(
            hashed.select(*vector_key, "doc_id"),
            hits_by_vector,
            vector_key,
            spread_by=["doc_id"],
        )
        .select(*PAPER_KEY, F.posexplode(neighbours))
        .select(
            *PAPER_KEY,
            (F.col("pos") + 1).cast("long").alias("rank"),
            "col.related_doc_id",
            "col.distance",
        )
    )


def group_into_themes(
    papers: DataFrame, related: DataFrame, radius: float = DISTANCE_THRESHOLD
) -> DataFrame:
    """Group papers into themes, the connected components of the graph of papers related within ``radius``.

    Returns each paper's ``theme_id`` (the theme's smallest doc_id), ``theme_size`` and ``link_count``.
    A paper with no edges forms its own theme.
    """
    endpoints = ["doc_id", "related_doc_id"]
    edges = truncate_lineage(
        related.filter(F.col("distance") <= radius)
        .select(
            "collection_name",
            F.least(*endpoints).alias("a"),
            F.greatest(*endpoints).alias("b"),
        )
        .distinct()
    )
    members = truncate_lineage(
        connected_components(edges, ["collection_name"]).withColumnRenamed(
            "node", "doc_id"
        )
    )
    theme_key = ["collection_name", "component"]
    themes = members.groupBy(*theme_key).agg(
        F.min("doc_id").alias("theme_id"), F.count("*").alias("theme_size")
    )
    degrees = (
        edges.select("collection_name", F.explode(F.array("a", "b")).alias("doc_id"))
        .groupBy(*PAPER_KEY)
        .count()
    )
    return (
        papers.select(*PAPER_KEY)
        .join(
            lookup_join(members, themes, theme_key, spread_by=["doc_id"]),
            PAPER_KEY,
            "left",
        )
        .join(degrees, PAPER_KEY, "left")
        .select(
            *PAPER_KEY,
            F.coalesce("theme_id", "doc_id").alias("theme_id"),
            F.coalesce("theme_size", F.lit(1)).alias("theme_size"),
            F.coalesce("count", F.lit(0)).alias("link_count"),
        )
    )
