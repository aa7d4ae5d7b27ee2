"""SQL equivalents of the final ``plans.streams`` results, for those that can be expressed in SQL."""

from chunkwell.plans.shared_sql import (
    HITS_CTE,
    LOAD_ROWS_CTE,
    SAVED_SEARCHES_CTE,
    rounded_distance_sql,
    embedded,
    build_upsert_cte,
)

RECORDS_AFTER_STREAM_SQL = f"""
WITH {LOAD_ROWS_CTE}, {build_upsert_cte("sound_rows")}
SELECT collection_name, id, row_no, text_chunk, source_path, embedding FROM records_after
"""

DAILY_PROGRESS_SQL = f"""
WITH {LOAD_ROWS_CTE}
SELECT collection_name, make_timestamp(epoch_us(loaded_at))::DATE AS load_day,
    count(*) AS row_count,
    count(DISTINCT load_id) AS load_count,
    count(*) FILTER (doc_id IS NULL OR chunk_id IS NULL) AS bad_rows,
    count(*) FILTER (coalesce(text_chunk, '') = '') AS empty_texts,
    max(loaded_at) AS last_loaded_at
FROM load_rows
GROUP BY ALL
"""

ANSWERED_QUESTIONS_SQL = f"""
WITH {HITS_CTE}
SELECT query_id, asked_at, prepared.collection_name,
    coalesce(list(id ORDER BY rank) FILTER (id IS NOT NULL), []) AS hit_ids, min(distance) AS best_distance
FROM prepared LEFT JOIN hits USING (query_id)
GROUP BY ALL
"""

STANDING_MATCHES_SQL = f"""
WITH {SAVED_SEARCHES_CTE}, {embedded("chunks", "raw_chunks")}
SELECT vector_id, row_number() OVER (PARTITION BY vector_id ORDER BY distance, row_no) AS rank,
    row_no, source_path, distance
FROM (SELECT vector_id, row_no, source_path, {rounded_distance_sql("q.embedding", "c.embedding")} AS distance
      FROM saved_searches q, chunks c)
QUALIFY rank <= 10
"""
