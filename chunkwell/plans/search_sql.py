"""Reference SQL for the plans in ``plans.search`` that can be expressed in SQL."""

from chunkwell.plans.shared_sql import (
    QUESTIONS_CTE,
    HITS_CTE,
    LOAD_ROWS_CTE,
    SAVED_SEARCHES_CTE,
    VALID_RECORDS_CTE,
    build_chunks_cte,
    rounded_distance_sql,
    embedded,
    joined,
    build_upsert_cte,
    build_ranking_cte,
    snippet_sql,
    strip,
    tokenize_sql,
    is_valid_vector_sql,
    words,
)
from chunkwell.settings import DEFAULT_COLLECTION, DEFAULT_QUESTION, SEARCH_TOOL


def trim_overlap_sql(previous: str, current: str) -> str:
    has_overlap = f"len({previous}) >= 50 AND len({current}) >= 50 AND {current}[:50] = {previous}[-50:]"
    return f"CASE WHEN {has_overlap} THEN {current}[51:] ELSE {current} END"


PREPARED_QUESTIONS_SQL = f"""
SELECT query_id, stripped IS NULL AS is_blank, coalesce(stripped, '{DEFAULT_QUESTION}') AS cli_text,
    stripped AS tool_text, nullif(query_text, '') AS loader_text
FROM (SELECT DISTINCT query_id, query_text, nullif({strip("query_text")}, '') AS stripped FROM questions)
"""

SEMANTIC_SEARCH_SQL = f"""
WITH {HITS_CTE}
SELECT query_id, rank, collection_name, id, distance, text_chunk,
    metadata.doc_id, metadata.chunk_id, metadata.source_path
FROM hits
"""

HYBRID_SEARCH_SQL = f"""
WITH {HITS_CTE}, uses AS (
    SELECT collection_name, id, token, count(*) AS f
    FROM (SELECT collection_name, id, unnest({tokenize_sql("text_chunk")}) AS token FROM stored_records)
    GROUP BY ALL
), sizes AS (
    SELECT collection_name, count(*) AS size FROM stored_records GROUP BY ALL
), postings AS (
    SELECT *, sum(f) OVER (PARTITION BY collection_name, id) AS length,
        sum(f) OVER (PARTITION BY collection_name) / size AS usual,
        count(*) OVER (PARTITION BY collection_name, token) AS holders
    FROM uses JOIN sizes USING (collection_name)
), valued AS (
    SELECT query_id, id,
        round(sum(ln((size + 1) / (holders + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / usual)), 6) AS bm25
    FROM (SELECT DISTINCT query_id, collection_name, unnest({tokenize_sql("query_text")}) AS token FROM prepared)
    JOIN postings USING (collection_name, token)
    GROUP BY ALL
), by_keyword AS (
    SELECT query_id, id, row_number() OVER (PARTITION BY query_id ORDER BY bm25 DESC, id) AS keyword_rank FROM valued
    QUALIFY keyword_rank <= 10
), fused AS (
    SELECT *, coalesce(1 / (60 + keyword_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS score
    FROM by_keyword FULL JOIN (SELECT query_id, id, rank AS vector_rank FROM hits) USING (query_id, id)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank, id, score,
    keyword_rank, vector_rank
FROM fused
QUALIFY rank <= 10
"""

FORMATTED_HITS_SQL = f"""
WITH {HITS_CTE}
SELECT query_id, rank, id, round(raw_distance, 4) AS distance,
    coalesce(metadata.doc_id, 'n/a') AS doc_id,
    coalesce(metadata.chunk_id::VARCHAR, 'n/a') AS chunk_id,
    nullif(metadata.source_path, '') AS source_path,
    nullif({snippet_sql("text_chunk")}, '') AS snippet
FROM hits
"""

RESULT_ENVELOPES_SQL = f"""
WITH {HITS_CTE}
SELECT query_id, query_text, prepared.collection_name, 10::BIGINT AS top_k, count(id) AS hit_count,
    coalesce(
        list(struct_pack(rank, id, distance, text_chunk) ORDER BY rank) FILTER (id IS NOT NULL), []) AS results
FROM prepared LEFT JOIN hits USING (query_id)
GROUP BY ALL
"""

TOOL_CALL_ANSWERS_SQL = f"""
WITH parsed AS (
    SELECT DISTINCT call_id, tool_name,
        CASE WHEN arguments IS NULL THEN '{{}}' WHEN json_valid(arguments) THEN arguments END::JSON AS members
    FROM tool_calls
),
queries AS (SELECT *, json_extract(members, '$.*')[-1] AS query FROM parsed),
checked AS (
    SELECT call_id, nullif({strip("query ->> '$'")}, '') AS stripped,
        CASE WHEN tool_name IS DISTINCT FROM '{SEARCH_TOOL}' THEN 'unknown_tool'
            WHEN json_type(members) IS DISTINCT FROM 'OBJECT'
                OR len(list_filter(json_keys(members), lambda name: name <> 'query')) > 0
                OR (len(json_keys(members)) > 0 AND json_type(query) IS DISTINCT FROM 'VARCHAR') THEN 'bad_arguments'
            WHEN stripped IS NULL THEN 'missing_query' END AS error
    FROM queries
),
valid AS (
    SELECT call_id AS query_id, '{DEFAULT_COLLECTION}' AS collection_name, stripped AS query_text
    FROM checked WHERE error IS NULL
),
{embedded("asked", "valid", "query_text")}, {VALID_RECORDS_CTE}, {build_ranking_cte("ranked", "usable_records")},
answers AS (
    SELECT query_id AS call_id, query_text, count(id) AS hit_count,
        coalesce(list(id ORDER BY rank) FILTER (id IS NOT NULL), []) AS hit_ids
    FROM valid LEFT JOIN (SELECT * FROM ranked WHERE rank <= 10) USING (query_id)
    GROUP BY ALL
)
SELECT call_id, error, query_text, hit_count, hit_ids FROM checked LEFT JOIN answers USING (call_id)
"""

TOP_PAPERS_SQL = f"""
WITH {HITS_CTE},
best AS (
    SELECT query_id, metadata.doc_id, id AS best_id, distance
    FROM ranked JOIN stored_records USING (collection_name, id)
    WHERE metadata.doc_id IS NOT NULL
    QUALIFY rank = min(rank) OVER (PARTITION BY query_id, metadata.doc_id)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, doc_id) AS rank, doc_id, best_id, distance
FROM best
QUALIFY rank <= 10
"""

HITS_WITH_CONTEXT_SQL = f"""
WITH {HITS_CTE},
places AS (
    SELECT collection_name, metadata.doc_id, metadata.chunk_id::HUGEINT AS number, id, text_chunk FROM stored_records
    QUALIFY id = min(id) OVER (PARTITION BY collection_name, metadata.doc_id, metadata.chunk_id)
),
widened AS (
    SELECT query_id, rank, hits.id, earlier.id AS previous_id, later.id AS next_id,
        {words("earlier.text_chunk")} AS a, {words("hits.text_chunk")} AS b, {words("later.text_chunk")} AS c
    FROM hits
    LEFT JOIN places earlier ON earlier.collection_name = hits.collection_name
        AND earlier.doc_id = metadata.doc_id AND earlier.number + 1 = metadata.chunk_id
    LEFT JOIN places later ON later.collection_name = hits.collection_name
        AND later.doc_id = metadata.doc_id AND later.number - 1 = metadata.chunk_id
)
SELECT * EXCLUDE (a, b, c), {joined(f"a || {trim_overlap_sql('a', 'b')} || {trim_overlap_sql('b', 'c')}")} AS passage
FROM widened
"""

RETRIEVAL_QUALITY_SQL = f"""
WITH {HITS_CTE},
relevant AS (
    SELECT query_id, record_id AS id, max(grade) AS grade,
        row_number() OVER (PARTITION BY query_id ORDER BY max(grade) DESC) AS ideal_rank
    FROM relevance_labels SEMI JOIN prepared USING (query_id)
    GROUP BY query_id, record_id
    HAVING max(grade) > 0
)
SELECT query_id, count(*) AS relevant_count, count(rank) AS found_count, count(rank) / count(*) AS recall,
    coalesce(1 / min(rank), 0) AS reciprocal_rank,
    coalesce(sum(grade / log2(rank + 1)), 0) / sum(grade / log2(ideal_rank + 1)) FILTER (ideal_rank <= 10) AS ndcg
FROM relevant LEFT JOIN hits USING (query_id, id)
GROUP BY query_id
"""

PAPER_HIT_COUNTS_SQL = f"""
WITH {HITS_CTE}
SELECT collection_name, stored.metadata.doc_id, count(DISTINCT id) AS record_count, count(rank) AS hit_count,
    count(DISTINCT query_id) AS question_count, count(*) FILTER (rank = 1) AS first_places,
    min(distance) AS best_distance
FROM stored_records stored LEFT JOIN hits USING (collection_name, id)
GROUP BY ALL
"""

SEARCH_SHIFT_SQL = f"""
WITH {HITS_CTE}, {LOAD_ROWS_CTE}, {build_upsert_cte("accepted_rows")},
usable_after AS MATERIALIZED (SELECT * FROM records_after WHERE {is_valid_vector_sql("embedding")}),
{build_ranking_cte("ranked_after", "usable_after")},
either AS (
    SELECT query_id, id, hits.rank AS rank_before, later.rank AS rank_after
    FROM hits FULL JOIN (SELECT * FROM ranked_after WHERE rank <= 10) later USING (query_id, id)
)
SELECT query_id, count(rank_before) AS hits_before, count(rank_after) AS hits_after,
    count(rank_before + rank_after) AS kept,
    min(id) FILTER (rank_before = 1) AS top_before, min(id) FILTER (rank_after = 1) AS top_after
FROM prepared LEFT JOIN either USING (query_id)
GROUP BY query_id
"""

CHUNKING_COMPARISON_SQL = f"""
WITH {SAVED_SEARCHES_CTE},
settings(chunk_size, overlap) AS (VALUES (250::BIGINT, 25::BIGINT), (500, 50), (1000, 100)),
trials AS (SELECT * FROM paper_texts, settings),
{build_chunks_cte("windows", "trials", "raw_text", "chunk_size", "overlap")}, {embedded("chunks", "windows")},
hits AS (
    SELECT *, row_number() OVER (PARTITION BY chunk_size, vector_id ORDER BY distance, path, chunk_id) AS rank
    FROM (SELECT chunk_size, overlap, vector_id, path, chunk_id, {rounded_distance_sql("q.embedding", "c.embedding")} AS distance
          FROM saved_searches q, chunks c)
    QUALIFY rank <= 10
),
usual AS (SELECT DISTINCT vector_id, path, true AS is_shared FROM hits WHERE chunk_size = 500)
SELECT chunk_size, overlap, vector_id, arg_min(path, rank) AS best_path, min(distance) AS best_distance,
    avg(distance) AS mean_distance, count(DISTINCT path) AS paper_count,
    count(DISTINCT path) FILTER (is_shared) AS shared_papers
FROM hits LEFT JOIN usual USING (vector_id, path)
GROUP BY ALL
"""

SEARCH_AS_OF_SQL = f"""
WITH {QUESTIONS_CTE}, {LOAD_ROWS_CTE}, {embedded("loaded", "accepted_rows")},
versions AS (
    SELECT collection_name, id, text_chunk, embedding, load_id, loaded_at, row_no FROM loaded
    UNION ALL
    SELECT collection_name, id, text_chunk, embedding, NULL, NULL, NULL FROM stored_records
),
seen AS (
    SELECT query_id, id, text_chunk, load_id, q.embedding AS question, v.embedding AS record
    FROM asked q JOIN versions v USING (collection_name)
    WHERE loaded_at IS NULL OR loaded_at <= asked_at
    QUALIFY row_number() OVER (PARTITION BY query_id, id ORDER BY loaded_at DESC NULLS LAST, row_no DESC) = 1
),
usable_seen AS MATERIALIZED (SELECT * FROM seen WHERE {is_valid_vector_sql("record")})
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS rank,
    id, distance, text_chunk, load_id
FROM (SELECT *, {rounded_distance_sql("question", "record")} AS distance FROM usable_seen)
QUALIFY rank <= 10
"""
