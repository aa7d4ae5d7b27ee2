"""Persistent vector indexes. Approximate search probes nearby cells; exact search probes all that may hold a hit."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.functions.vectors import is_zero
from chunkwell.operators.blocks import MAX_PRUNING_VALUES
from chunkwell.operators.cells import (
    assign_cells,
    update_cell_sizes,
    route_queries,
    with_dominant_papers,
    drop_excess_duplicates,
)
from chunkwell.operators.centres import (
    find_oversized_cells,
    train_tree,
    build_tree_from_centres,
    default_cell_count,
    with_parts,
)
from chunkwell.operators.clustering import cluster_records
from chunkwell.operators.directions import PART_COLUMN, find_candidate_parts
from chunkwell.operators.nearest import nearest
from chunkwell.operators.shells import (
    shell_pushdown_filter,
    find_probed_shells,
    shell_cones,
    cell_shell_id,
    shell_index,
)
from chunkwell.operators.skew import lookup_join
from chunkwell.runtime import Limit, broadcast_if_small, truncate_lineage
from chunkwell.settings import EMBEDDING_DIM, RECORD_KEY, TOP_K
from chunkwell.sources.bucketed import BucketedTable

MIN_STABLE_CELLS = 16

# A Parquet Bloom filter on id lets a small upsert skip row groups that hold none of the entries it replaces.
ID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


class VectorIndex:
    """An IVF index stored as two tables: a centroid tree whose leaves are cells, and the vectors assigned to them.

    Records and queries are routed by beam search, so each is compared with only a few centroids. Entries are
    bucketed and sorted by cell, so scans skip cells that no query probes. Returned distances are always
    exact; only the set of records found is approximate. Every write commits both tables atomically,
    so an interrupted write leaves the index unchanged.
    """

    def __init__(
        self, spark: SparkSession, path: str, dimension: int = EMBEDDING_DIM
    ) -> None:
        self.spark = spark
        self.path = path
        self.dimension = dimension

    def build(
        self,
        records: DataFrame,
        *,
        per_collection: bool = False,
        keep: Sequence[str] = (),
        revision: int = 0,
        cells: Callable[[int], int] = default_cell_count,
    ) -> VectorIndex:
        """Train the centroid tree on all valid ``records`` and index them.

        With ``per_collection``, each query must specify a collection; otherwise queries search all
        collections. ``keep`` lists narrow columns to store in the index and return with each hit.
        ``cells`` maps a record count to the number of cells.
        """
        scope = ["collection_name"] if per_collection else []
        vectors = _select_vectors(records, keep)
        tree = train_tree(vectors, scope, self.dimension, cells)
        entries = assign_cells(vectors, tree, scope, self.dimension, with_shell=True)
        self._replace(entries, tree, scope, keep=list(keep), revision=revision)
        return self

    def build_settled(self, records: DataFrame) -> DataFrame:
        """Index all collections together, refining the centroids until convergence. Zero vectors are excluded.

        Returns each record's ``cell`` and its ``distance`` to that cell's centroid.
        """
        return self._settle(
            _select_vectors(records, []).filter(~is_zero("embedding")),
            [],
            MIN_STABLE_CELLS,
            keep=[],
        )

    def rebalance(self) -> DataFrame:
        """Recluster all entries into converged, balanced cells. Returns the same columns as ``build_settled``."""
        return self._settle(self.entries().drop("cell"), self._scope(), 1)

    def upsert(
        self, records: DataFrame, revision: int = 0, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``records`` using the existing tree, and delete the entries whose keys are in ``removed``.

        Only buckets with a cell that gains or loses an entry are rewritten, and cell sizes are updated
        incrementally from the changed rows. A new tree is trained for any collection not yet in the index.
        """
        scope = self._scope()
        vectors = _select_vectors(records, self._settings()["keep"])
        tree = self.tree()
        if scope:
            new_collection_vectors = vectors.join(
                broadcast_if_small(tree.select(*scope)), scope, "anti"
            )
            if not new_collection_vectors.isEmpty():
                tree = tree.unionByName(
                    train_tree(new_collection_vectors, scope, self.dimension),
                    allowMissingColumns=True,
                )
        keys = vectors.select(*RECORD_KEY)
        keys = keys if removed is None else keys.union(removed.select(*RECORD_KEY))
        existing_entries = _apply_pushdown_filters(
            self.entries(), keys, RECORD_KEY
        ).select(*RECORD_KEY, "cell")
        stale_entries = truncate_lineage(
            existing_entries.join(broadcast_if_small(keys), RECORD_KEY, "semi")
        )
        self._refile(vectors, stale_entries, tree, revision=revision)

    def split_crowded_cells(self) -> None:
        """Split cells that upserts have made oversized into normal-sized children, reassigning only their entries."""
        scope, tree = self._scope(), self.tree()
        cell_key = [*scope, "cell"]
        oversized = find_oversized_cells(tree, scope)
        if oversized.isEmpty():
            return
        oversized = truncate_lineage(oversized)
        members = truncate_lineage(
            lookup_join(
                _apply_pushdown_filters(self.entries(oversized), oversized, cell_key),
                oversized,
                cell_key,
                spread_by=["id"],
            )
        )
        tree = truncate_lineage(with_parts(tree, members, scope, self.dimension))
        self._refile(
            members.drop("cell", "_region", "_cells"),
            members.select(*RECORD_KEY, "cell"),
            tree,
        )

    def revision(self) -> int | None:
        """Return the ``revision`` of the last build or upsert, or None if the index has not been built."""
        return self._table().properties().get("revision")

    def search(
        self,
        queries: DataFrame,
        query_key: Sequence[str],
        k: int = TOP_K,
        *,
        margin: float | None = None,
        details: DataFrame | None = None,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest records for each query, in the format of ``operators.nearest``.

        A query always gets ``k`` hits if that many records exist. A larger ``margin`` improves
        recall at a higher cost; ``recall_curve`` measures the trade-off.
        """
        if margin is not None:
            queries = queries.withColumn("margin", F.lit(float(margin)))
        routed = self._route(queries, k)
        routed = (
            truncate_lineage(routed) if self._table().bucket_count() > 1 else routed
        )
        probed_entries = self.entries(routed.withColumn("cell", F.explode("cell")))
        return self._score(routed, probed_entries, query_key, k, details=details)

    def neighbours(self, k: int = TOP_K) -> DataFrame:
        """Return each entry's approximate ``k`` nearest neighbours from other papers in the same collection."""
        if not self.per_collection():
            raise ValueError(
                "neighbours are found within a collection, which takes an index built per collection"
            )
        entries = self.entries()
        queries = entries.select(
            "collection_name",
            F.col("id").alias("own_id"),
            F.col("doc_id").alias("own_paper"),
            "embedding",
        )
        tree = truncate_lineage(
            with_dominant_papers(self.tree(), entries, self._scope())
        )
        has_oversized_cells = (
            not self.cells()
            .filter(F.col("cell_size") > Limit.TILE_VECTORS.of(self.spark))
            .isEmpty()
        )
        hits = self._score(
            route_queries(
                queries, tree, self._scope(), k, self.dimension, own_paper="own_paper"
            ),
            drop_excess_duplicates(entries, k) if has_oversized_cells else entries,
            ["collection_name", "own_id"],
            k,
            unlike=("own_paper", "doc_id"),
            may_broadcast=False,
        )
        return hits.select(
            "collection_name",
            F.col("own_id").alias("id"),
            "rank",
            F.col("id").alias("neighbour_id"),
            "distance",
        )

    def recall_curve(
        self,
        queries: DataFrame,
        query_key: Sequence[str],
        margins: Sequence[float],
        k: int = TOP_K,
    ) -> DataFrame:
        """For each margin, report ``recall`` against exact search, centroids compared, and cells and records scored.

        A hit counts as correct if its distance is no greater than that of the query's farthest exact hit.
        """
        trial_key = ["margin", *query_key]
        trials = queries.withColumn(
            "margin", F.explode(F.lit([float(margin) for margin in margins]))
        )
        routed = truncate_lineage(self._route(trials, k))
        all_entries = self.entries().select(*RECORD_KEY, "embedding")
        exact_hits = nearest(
            queries,
            all_entries,
            query_key=query_key,
            record_key=RECORD_KEY,
            k=k,
            dimension=self.dimension,
        )
        max_distances = exact_hits.groupBy(*query_key).agg(
            F.max("distance").alias("reach")
        )
        trial_recall = (
            self._score(routed, self.entries(), trial_key, k)
            .join(max_distances, list(query_key))
            .groupBy(*trial_key)
            .agg(
                F.avg((F.col("distance") <= F.col("reach")).cast("int")).alias("recall")
            )
        )
        trial_cost = routed.select(
            *trial_key, F.size("cell").alias("cells"), "candidates", "centres"
        )
        record_count = self.cells().agg(F.sum("cell_size")).first()[0]
        return (
            trial_recall.join(trial_cost, trial_key)
            .groupBy("margin")
            .agg(
                F.count("*").alias("search_count"),
                F.avg("cells").alias("mean_cells"),
                F.try_divide(F.avg("candidates"), F.lit(record_count)).alias(
                    "scored_share"
                ),
                F.avg("recall").alias("recall"),
                F.min("recall").alias("worst_recall"),
                F.avg("centres").alias("mean_centres"),
            )
        )

    def tree(self) -> DataFrame:
        """Return every tree node with its ``path``, centroid ``embedding`` and subtree entry count ``cell_size``."""
        return self._table(self._scope()).companion()

    def cells(self) -> DataFrame:
        return self.tree().filter(F.col("cell").isNotNull())

    def entries(self, cells: DataFrame | None = None) -> DataFrame:
        """Read all entries, or only the buckets that contain the given ``cells``."""
        return self._table(self._scope()).read(near=cells).drop("distance", "shell")

    def per_collection(self) -> bool:
        return bool(self._scope())

    def _table(self, scope: Sequence[str] = ()) -> BucketedTable:
        layout = {
            "bucket_by": [*scope, "cell"],
            "sort_by": [*scope, "cell", "shell"],
            "options": ID_BLOOM_FILTER_OPTIONS,
        }
        return BucketedTable(self.spark, f"{self.path}/entries", RECORD_KEY, **layout)

    def _settle(
        self, vectors: DataFrame, scope: list[str], min_cells: int, **settings: object
    ) -> DataFrame:
        assigned, centroids = cluster_records(vectors, scope, self.dimension, min_cells)
        assigned = assigned.withColumn("shell", shell_index(1 - F.col("distance")))
        entries = self._replace(
            assigned,
            build_tree_from_centres(centroids, scope, self.dimension),
            scope,
            **settings,
        )
        return entries.select(*RECORD_KEY, "cell", "distance")

    def _replace(
        self, entries: DataFrame, tree: DataFrame, scope: list[str], **settings: object
    ) -> DataFrame:
        settings |= {"scope": scope, "dimension": self.dimension}
        return self._table(scope).replace(
            entries,
            lambda added: update_cell_sizes(tree, scope, added, None),
            **settings,
        )

    def _refile(
        self,
        vectors: DataFrame,
        stale_entries: DataFrame,
        tree: DataFrame,
        **settings: object,
    ) -> None:
        scope = self._scope()
        assigned = assign_cells(vectors, tree, scope, self.dimension, with_shell=True)
        self._table(scope).upsert(
            assigned,
            lambda added: update_cell_sizes(tree, scope, added, stale_entries),
            stale_entries,
            **settings,
        )

    def _settings(self) -> dict:
        if not (settings := self._table().properties()):
            raise FileNotFoundError(
                f"no build of the index has been completed at {self.path}"
            )
        if settings["dimension"] != self.dimension:
            raise ValueError(
                f"{self.path} indexes vectors of {settings['dimension']} numbers, not {self.dimension}"
            )
        return settings

    def _scope(self) -> list[str]:
        return self._settings()["scope"]

    def _route(self, queries: DataFrame, k: int) -> DataFrame:
        return route_queries(queries, self.tree(), self._scope(), k, self.dimension)

    def _score(
        self,
        routed: DataFrame,
        entries: DataFrame,
        query_key: Sequence[str],
        k: int,
        **options: object,
    ) -> DataFrame:
        scope = self._scope()
        hits = nearest(
            routed.drop("candidates", "centres"),
            entries,
            query_key=query_key,
            record_key=[name for name in RECORD_KEY if name not in scope],
            scope=[*scope, "cell"],
            k=k,
            dimension=self.dimension,
            by_direction=False,
            **options,
        )
        return hits.drop("cell")


class ExactIndex(VectorIndex):
    """Exact search over the same stored index, with the same hits and tie-breaking as a brute-force scan.

    An approximate search gives an upper bound on the k-th distance. Only the shells (distance bands within a cell)
    that can hold a record within that bound are read and scored. Unlike a pruned scan, this pays off even for one query.
    """

    @classmethod
    def of(cls, index: VectorIndex) -> ExactIndex:
        return cls(index.spark, index.path, index.dimension)

    def search(
        self,
        queries: DataFrame,
        query_key: Sequence[str],
        k: int = TOP_K,
        *,
        margin: float | None = None,
        details: DataFrame | None = None,
    ) -> DataFrame:
        """Return the exact ``k`` nearest records for each query. ``margin`` affects only the cost."""
        scope = self._scope()
        queries = truncate_lineage(queries)
        kth_hits = (
            super()
            .search(queries, query_key, k, margin=margin)
            .filter(F.col("rank") == k)
        )
        upper_bounds = truncate_lineage(kth_hits.select(*query_key, "distance"))
        cones = shell_cones(self.cells(), scope)
        routed = find_candidate_parts(
            queries, upper_bounds, cones, scope, query_key, self.dimension
        )
        search_radii = upper_bounds.withColumnRenamed("distance", "_reach")
        routed = truncate_lineage(
            lookup_join(routed, search_radii, query_key, "left", spread_by=query_key)
        )
        probed_shells = truncate_lineage(find_probed_shells(routed, PART_COLUMN, scope))
        entries = (
            self._table(scope)
            .read(near=probed_shells)
            .filter(shell_pushdown_filter(probed_shells))
        )
        shell_entries = entries.withColumn("cell", cell_shell_id()).drop(
            "distance", "shell"
        )
        shell_queries = routed.withColumnRenamed(PART_COLUMN, "cell")
        return self._score(
            shell_queries, shell_entries, query_key, k, reach="_reach", details=details
        ).drop("_reach")


def _select_vectors(records: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    return records.select(*RECORD_KEY, "metadata.doc_id", *extra_columns, "embedding")


def _apply_pushdown_filters(
    entries: DataFrame, keys: DataFrame, columns: list[str]
) -> DataFrame:
    """Add IN filters so that the scan can skip rows that a join with ``keys`` would drop.

    Filters on the longest prefix of ``columns`` with at most ``MAX_PRUNING_VALUES`` distinct keys, if any.
    """
    distinct_keys = (
        keys.select(*columns).distinct().limit(MAX_PRUNING_VALUES + 1).collect()
    )
    if len(distinct_keys) > MAX_PRUNING_VALUES:
        return (
            _apply_pushdown_filters(entries, keys, columns[:-1])
            if len(columns) > 1
            else entries
        )
    for name in columns:
        entries = entries.filter(
            F.col(name).isin([*{row[name] for row in distinct_keys}])
        )
    return entries
