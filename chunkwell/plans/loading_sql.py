"""Reference SQL for the plans in ``plans.loading`` that can be expressed in SQL."""

from chunkwell.plans.shared_sql import (
    LOAD_ROWS_CTE,
    NUMBERED_CHUNKS_CTE,
    rounded_distance_sql,
    embedded,
    build_upsert_cte,
    is_valid_vector_sql,
)
from chunkwell.settings import DEFAULT_COLLECTION, DEFAULT_QUESTION

CHUNK_TABLE_LOAD_CTE = f"""
{NUMBERED_CHUNKS_CTE}, {embedded("new_records", "numbered_chunks")},
old_records AS (SELECT * FROM stored_records WHERE collection_name = '{DEFAULT_COLLECTION}'),
collection AS (
    SELECT id, doc_id, chunk_id, source_path, text_chunk, embedding FROM new_records
    UNION ALL
    SELECT id, metadata.doc_id, metadata.chunk_id, metadata.source_path, text_chunk, embedding
    FROM old_records ANTI JOIN new_records USING (id)
)"""

COLLECTION_AFTER_LOAD_SQL = f"WITH {CHUNK_TABLE_LOAD_CTE} SELECT * FROM collection"

COLLECTION_AFTER_RESUME_SQL = f"""
WITH {CHUNK_TABLE_LOAD_CTE},
first_half AS (SELECT id FROM numbered_chunks QUALIFY row_number() OVER (ORDER BY row_no) <= count(*) OVER () // 2)
SELECT id, text_chunk, embedding,
    CASE WHEN id IN (SELECT id FROM first_half) THEN 'loaded'
        WHEN id IN (SELECT id FROM old_records) THEN 'stored' ELSE 'absent' END AS at_stop
FROM collection
"""

TRIAL_RUN_HITS_SQL = f"""
WITH {NUMBERED_CHUNKS_CTE},
first_rows AS (SELECT * FROM numbered_chunks ORDER BY row_no LIMIT 200),
question AS (SELECT '{DEFAULT_QUESTION}' AS query_text),
{embedded("records", "first_rows")}, {embedded("asked", "question", "query_text")}
SELECT row_number() OVER (ORDER BY distance, id) AS rank, id, distance, text_chunk, count(*) OVER () AS records_stored
FROM (SELECT id, text_chunk, {rounded_distance_sql("q.embedding", "r.embedding")} AS distance FROM asked q, records r)
QUALIFY rank <= 10
"""

RECORDS_AFTER_LOADS_SQL = f"""
WITH {LOAD_ROWS_CTE}, {build_upsert_cte("accepted_rows")}
SELECT * EXCLUDE (load_id, row_no) FROM records_after
"""

UPSERT_OUTCOMES_SQL = f"""
WITH {LOAD_ROWS_CTE}, {build_upsert_cte("accepted_rows")}
SELECT collection_name, id,
    CASE WHEN load_id IS NULL THEN 'kept' WHEN stored.id IS NULL THEN 'inserted' ELSE 'replaced' END AS effect, load_id
FROM records_after LEFT JOIN stored_records stored USING (collection_name, id)
"""

CHANGE_ACTIONS_SQL = f"""
WITH {LOAD_ROWS_CTE}, {build_upsert_cte("accepted_rows")}
SELECT collection_name, id, row_no,
    CASE WHEN stored.id IS NULL THEN 'insert'
        WHEN stored.text_chunk IS DISTINCT FROM winner.text_chunk OR NOT {is_valid_vector_sql("stored.embedding")} THEN 'reembed'
        WHEN metadata.doc_id IS DISTINCT FROM doc_id OR metadata.chunk_id IS DISTINCT FROM chunk_id
            OR metadata.source_path IS DISTINCT FROM source_path THEN 'metadata'
        ELSE 'unchanged' END AS action,
    CASE WHEN action IN ('insert', 'reembed') THEN winner.embedding ELSE stored.embedding END AS embedding
FROM embedded_winners winner LEFT JOIN stored_records stored USING (collection_name, id)
"""
