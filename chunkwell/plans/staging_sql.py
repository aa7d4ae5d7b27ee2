"""SQL equivalents of the queries in ``plans.staging``."""

from chunkwell.plans.shared_sql import (
    LOAD_ROWS_CTE,
    NUMBERED_CHUNKS_CTE,
    build_upsert_cte,
    strip,
)

METADATA_EXPR = (
    "{'doc_id': doc_id, 'chunk_id': chunk_id, 'source_path': source_path} AS metadata"
)

DOCUMENT_IDS_SQL = f"WITH {NUMBERED_CHUNKS_CTE} SELECT DISTINCT source_path, doc_id FROM identified_chunks"

DOC_ID_COLLISIONS_SQL = f"""
WITH {NUMBERED_CHUNKS_CTE}
SELECT doc_id,
    CASE WHEN count(DISTINCT {strip("source_path")}) = 1 THEN 'padding' ELSE 'digest' END AS cause,
    count(DISTINCT source_path) AS path_count,
    count(*) AS chunk_count,
    list_sort(list(DISTINCT source_path)) AS paths
FROM identified_chunks
GROUP BY doc_id
HAVING path_count > 1
"""

STAGED_CHUNKS_SQL = f"WITH {NUMBERED_CHUNKS_CTE} SELECT * FROM numbered_chunks"

RECORD_IDS_SQL = f"SELECT row_no, id FROM ({STAGED_CHUNKS_SQL})"

RECORD_METADATA_SQL = f"SELECT id, {METADATA_EXPR} FROM ({STAGED_CHUNKS_SQL})"

FIRST_STAGED_ROWS_SQL = f"SELECT row_no, id, text_chunk FROM ({STAGED_CHUNKS_SQL}) ORDER BY row_no LIMIT 200"

LOAD_VALIDATION_SQL = f"""
WITH {LOAD_ROWS_CTE}
SELECT load_id,
    count(*) AS row_count,
    count(*) - count(doc_id) AS null_doc_ids,
    count(*) - count(chunk_id) AS bad_chunk_ids,
    count(*) - count(text_chunk) AS null_texts,
    null_doc_ids + bad_chunk_ids = 0 AS accepted,
    min(row_no) FILTER (doc_id IS NULL OR chunk_id IS NULL) AS first_bad_row_no
FROM load_rows
GROUP BY load_id
"""

COERCED_RECORDS_SQL = f"WITH {LOAD_ROWS_CTE} SELECT row_no, collection_name, id, text_chunk, {METADATA_EXPR} FROM accepted_rows"

COLLECTION_COUNTS_SQL = f"""
WITH {LOAD_ROWS_CTE},
timed AS (SELECT *, min(loaded_at) OVER (PARTITION BY collection_name, load_id) AS started_at FROM accepted_rows),
marked AS (
    SELECT timed.*, stored.id IS NULL
        AND rank() OVER (PARTITION BY timed.collection_name, timed.id ORDER BY started_at, load_id) = 1 AS is_new
    FROM timed LEFT JOIN stored_records stored USING (collection_name, id)
),
loads AS (
    SELECT load_id, collection_name, started_at, count(*) AS rows_staged,
        count(DISTINCT id) FILTER (is_new) AS records_added,
        count(DISTINCT id) FILTER (NOT is_new) AS records_replaced
    FROM marked GROUP BY ALL
)
SELECT * EXCLUDE (started_at),
    ((SELECT count(*) FROM stored_records stored WHERE stored.collection_name = loads.collection_name)
        + sum(records_added) OVER (PARTITION BY collection_name ORDER BY started_at, load_id))::BIGINT AS records_after
FROM loads
"""

STALE_RECORDS_SQL = f"""
WITH {LOAD_ROWS_CTE}, {build_upsert_cte("accepted_rows")},
newest AS (
    SELECT collection_name, doc_id, load_id AS newest_load_id FROM accepted_rows
    QUALIFY row_number() OVER (PARTITION BY collection_name, doc_id ORDER BY loaded_at DESC, row_no DESC) = 1
)
SELECT collection_name, id, doc_id, newest_load_id, load_id AS written_by
FROM records_after JOIN newest USING (collection_name, doc_id)
ANTI JOIN (SELECT collection_name, doc_id, id, load_id AS newest_load_id FROM accepted_rows)
    USING (collection_name, doc_id, id, newest_load_id)
"""
