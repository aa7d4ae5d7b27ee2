"""Point-in-time search for auditing past answers: query each collection as of the time a question was asked.

Loads are not replayed. Each record version has a validity interval (SCD Type 2), and a single
search matches every question to the versions whose interval contains its timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.encoders import Encoder
from chunkwell.operators.loads import accepted_records
from chunkwell.operators.nearest import nearest
from chunkwell.operators.questions import prepare_questions
from chunkwell.operators.skew import latest_per_key
from chunkwell.runtime import broadcast_if_small, truncate_lineage, scratch_table
from chunkwell.settings import RECORD_KEY, TOP_K

# Sentinels for open-ended intervals, in epoch microseconds. They sort before and after every timestamp.
ALWAYS, NEVER = -(1 << 63), (1 << 63) - 1


def build_version_history(
    base_records: DataFrame, load_rows: DataFrame, encoder: Encoder
) -> DataFrame:
    """Return every record version with its validity interval (``since``, ``until``) and ``load_id``.

    ``base_records`` predate all loads. Rejected loads and rows superseded by another row with the
    same timestamp produce no version and are not embedded.
    """
    deduplicated = latest_per_key(
        accepted_records(load_rows).drop("metadata"),
        [*RECORD_KEY, "loaded_at"],
        ["row_no"],
    )
    updates = deduplicated.select(
        *RECORD_KEY, "text_chunk", "load_id", F.unix_micros("loaded_at").alias("since")
    )
    replaced_at = F.lead("since", 1, NEVER).over(
        Window.partitionBy(*RECORD_KEY).orderBy("since")
    )
    embedded = scratch_table(encoder.embed(updates), "versions")
    intervals = truncate_lineage(
        embedded.select(*RECORD_KEY, "since", replaced_at.alias("until"))
    )
    first_loads = intervals.groupBy(*RECORD_KEY).agg(F.min("since").alias("until"))
    base_versions = base_records.select(
        *RECORD_KEY, "text_chunk", "embedding", F.lit(ALWAYS).alias("since")
    )
    base_versions = base_versions.join(
        broadcast_if_small(first_loads), RECORD_KEY, "left"
    )
    base_versions = base_versions.withColumn("until", F.coalesce("until", F.lit(NEVER)))
    return base_versions.unionByName(
        embedded.join(broadcast_if_small(intervals), [*RECORD_KEY, "since"]), True
    )


def search_history(
    base_records: DataFrame,
    load_rows: DataFrame,
    questions: DataFrame,
    encoder: Encoder,
    k: int = TOP_K,
) -> DataFrame:
    """Return each question's ``k`` nearest records as of ``asked_at``, with that version's text and ``load_id``."""
    versions = build_version_history(base_records, load_rows, encoder)
    as_of = F.unix_micros("asked_at").alias("moment")
    queries = (
        prepare_questions(questions)
        .select("query_id", "collection_name", "query_text", as_of)
        .distinct()
    )
    hits = nearest(
        truncate_lineage(encoder.embed(queries, "query_text").drop("query_text")),
        versions.select(*RECORD_KEY, "since", "until", "embedding"),
        query_key=["query_id"],
        record_key=["id", "since"],
        scope=["collection_name"],
        k=k,
        during=("moment", "since", "until"),
        details=versions.select(*RECORD_KEY, "since", "text_chunk", "load_id"),
        dimension=encoder.dimension,
    )
    return hits.select("query_id", "rank", "id", "distance", "text_chunk", "load_id")
