"""SQL equivalents of the queries in ``plans.vectors``."""

from chunkwell.plans.shared_sql import (
    QUESTIONS_CTE,
    SAVED_SEARCHES_CTE,
    VALID_RECORDS_CTE,
    build_chunks_cte,
    rounded_distance_sql,
    embedded,
    build_doc_id_cte,
    l2_norm_sql,
    snippet_sql,
    build_unit_vectors_cte,
    words,
)


def build_feature_hashing_cte(name: str, source: str, column: str) -> str:
    """Build CTEs that add an ``embedding`` of ``column`` to ``source`` using signed feature hashing."""
    join_key = f"md5(coalesce(given.{column}, ''))"
    return f"""
{name}_texts AS (SELECT DISTINCT {join_key} AS text, {words(f"lower(given.{column})")} AS word_list FROM {source} given),
{name}_parts AS (
    SELECT text, ('0x' || left(md5(word), 8))::BIGINT % 384 + 1 AS place,
        CASE WHEN md5(word)[9] < '8' THEN 1 ELSE -1 END AS value
    FROM (SELECT text, unnest(word_list) AS word FROM {name}_texts)
),
{build_unit_vectors_cte(f"{name}_vectors", f"{name}_texts", f"{name}_parts")},
{name} AS MATERIALIZED (
    SELECT given.*, embedding FROM {source} given JOIN {name}_vectors vectors ON vectors.text = {join_key}
)"""


HASHED_DOCUMENTS_CTE = f"""
named AS (
    SELECT 'file:/corpus/' || coalesce(source, 'unknown') || '/' || doc_id || '.pdf' AS source_path, text FROM documents
),
{build_chunks_cte("windows", "named", "text")}, {build_doc_id_cte("chunks", "windows")}, {build_feature_hashing_cte("vectors", "chunks", "text_chunk")},
hashed_chunks AS (SELECT *, doc_id || ':' || chunk_id AS id FROM vectors)"""

STORE_DISTANCES_CTE = f"""
{SAVED_SEARCHES_CTE}, {VALID_RECORDS_CTE},
distances AS (
    SELECT vector_id, collection_name, id, {rounded_distance_sql("q.embedding", "r.embedding")} AS distance
    FROM saved_searches q, usable_records r
)"""

CHUNK_VECTORS_SQL = f"WITH {embedded('vectors', 'raw_chunks')} SELECT row_no, known_tokens, embedding FROM vectors"

HASHED_CHUNK_VECTORS_SQL = f"WITH {HASHED_DOCUMENTS_CTE} SELECT source_path, chunk_id, id, embedding FROM hashed_chunks"

HASHED_SEARCH_HITS_SQL = f"""
WITH {HASHED_DOCUMENTS_CTE}, {build_feature_hashing_cte("passages", "benchmark", "text")},
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY distance, id, source_path) AS rank
    FROM (SELECT item_id, id, source_path, {rounded_distance_sql("q.embedding", "c.embedding")} AS distance
          FROM passages q, hashed_chunks c)
    QUALIFY rank <= 10
)
SELECT item_id, rank, id, distance, {snippet_sql("text_chunk")} AS snippet
FROM nearest JOIN hashed_chunks USING (id, source_path)
"""

UNIT_VECTORS_SQL = f"""
SELECT collection_name, id, len(embedding) AS dimension, norm,
    CASE WHEN norm = 0 THEN embedding
        WHEN norm > 0 THEN list_transform(embedding::DOUBLE[], lambda x: x / norm)::FLOAT[] END AS unit_embedding
FROM (
    SELECT *, CASE WHEN len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        THEN {l2_norm_sql("list_filter(embedding, lambda x: isfinite(x))")} END AS norm
    FROM stored_records
)
"""

LABELLED_DISTANCES_SQL = f"""
WITH {QUESTIONS_CTE}, {VALID_RECORDS_CTE},
pairs AS (SELECT DISTINCT query_id, record_id FROM relevance_labels),
scored AS (
    SELECT query_id, record_id, {rounded_distance_sql("q.embedding", "r.embedding")} AS distance
    FROM pairs JOIN asked q USING (query_id)
    JOIN usable_records r ON r.collection_name = q.collection_name AND r.id = record_id
)
SELECT * FROM pairs LEFT JOIN scored USING (query_id, record_id)
"""

RANKED_LABELS_SQL = f"""
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, record_id) AS rank, record_id, distance
FROM ({LABELLED_DISTANCES_SQL})
WHERE distance IS NOT NULL
QUALIFY rank <= 10
"""

SIMILARITY_JOIN_SQL = f"""
WITH {STORE_DISTANCES_CTE},
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY vector_id ORDER BY distance, collection_name, id) AS rank
    FROM distances QUALIFY rank <= 10
)
SELECT vector_id, rank, collection_name, id, distance, text_chunk, metadata.doc_id
FROM nearest JOIN stored_records USING (collection_name, id)
"""

VECTOR_TOPK_SQL = f"""
SELECT rank, collection_name, id, distance, text_chunk FROM ({SIMILARITY_JOIN_SQL})
QUALIFY vector_id = min(vector_id) OVER ()
"""

RECORDS_WITHIN_DISTANCE_SQL = (
    f"WITH {STORE_DISTANCES_CTE} SELECT * FROM distances WHERE distance <= 0.4"
)
