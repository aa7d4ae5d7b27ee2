"""SQL equivalents of the queries in ``plans.upkeep``."""

from chunkwell.plans.shared_sql import (
    VALID_RECORDS_CTE,
    rounded_distance_sql,
    embedded,
    joined,
    l2_norm_sql,
    normalize_whitespace_sql,
    snippet_sql,
    tokenize_sql,
    is_valid_vector_sql,
    words,
)
from chunkwell.settings import DEFAULT_COLLECTION

RELATED_PAPERS_CTE = f"""
{VALID_RECORDS_CTE},
elements AS (
    SELECT collection_name, metadata.doc_id, unnest(range(384)) AS place,
        coalesce(unnest(embedding)::DOUBLE / nullif(size, 0), 0) AS value
    FROM (SELECT *, {l2_norm_sql("embedding")} AS size FROM usable_records WHERE metadata.doc_id IS NOT NULL)
),
papers AS MATERIALIZED (
    SELECT collection_name, doc_id, list(value ORDER BY place) AS embedding
    FROM (SELECT collection_name, doc_id, place, sum(value) AS value FROM elements GROUP BY ALL)
    GROUP BY ALL
),
relatives AS (
    SELECT collection_name, doc_id,
        row_number() OVER (PARTITION BY collection_name, doc_id ORDER BY distance, related_doc_id) AS rank,
        related_doc_id, distance
    FROM (
        SELECT collection_name, a.doc_id, b.doc_id AS related_doc_id,
            {rounded_distance_sql("a.embedding", "b.embedding")} AS distance
        FROM papers a JOIN papers b USING (collection_name)
        WHERE a.doc_id <> b.doc_id
    )
    QUALIFY rank <= 10
)"""

OPEN_COLLECTIONS_SQL = f"""
SELECT collection_name, 'cosine' AS metric, count(id) = 0 AS created, count(id) AS record_count
FROM (
    SELECT collection_name, id FROM stored_records
    UNION ALL
    SELECT coalesce(collection_name, '{DEFAULT_COLLECTION}'), NULL FROM questions
)
GROUP BY collection_name
"""

REEMBEDDED_RECORDS_SQL = f"""
WITH texts AS (SELECT collection_name, id, text_chunk FROM stored_records WHERE text_chunk IS NOT NULL),
{embedded("fresh", "texts")}, {VALID_RECORDS_CTE},
drifts AS (
    SELECT collection_name, id,
        CASE WHEN {l2_norm_sql("fresh.embedding")} + {l2_norm_sql("usable_records.embedding")} = 0 THEN 0
            ELSE {rounded_distance_sql("fresh.embedding", "usable_records.embedding")} END AS drift
    FROM fresh JOIN usable_records USING (collection_name, id)
)
SELECT collection_name, id,
    CASE WHEN stored.text_chunk IS NULL THEN 'no_text' WHEN drift IS NULL THEN 'resized'
        WHEN drift > 0.01 THEN 'moved' ELSE 'same' END AS status,
    drift, coalesce(fresh.embedding, stored.embedding) AS embedding
FROM stored_records stored LEFT JOIN fresh USING (collection_name, id) LEFT JOIN drifts USING (collection_name, id)
"""

MERGED_RECORDS_SQL = f"""
WITH {VALID_RECORDS_CTE}
SELECT id, collection_name AS from_collection, count(*) OVER same_id AS copies,
    count(DISTINCT [text_chunk]) OVER same_id > 1 AS conflict, text_chunk, metadata, embedding
FROM usable_records
WINDOW same_id AS (PARTITION BY id)
QUALIFY collection_name = max(collection_name) OVER same_id
"""

SNIPPETS_SQL = f"""
SELECT collection_name, id, {snippet_sql("text_chunk")} AS snippet,
    coalesce(length({normalize_whitespace_sql("text_chunk")}) > 220, false) AS truncated
FROM stored_records
"""

RECORD_AUDIT_SQL = f"""
WITH {VALID_RECORDS_CTE},
sizes AS (SELECT collection_name, id, {l2_norm_sql("embedding")} AS size FROM usable_records)
SELECT collection_name,
    count(*) AS record_count,
    count(*) FILTER (size IS NULL) AS bad_vectors,
    count(*) FILTER (size = 0) AS zero_vectors,
    count(*) FILTER (size > 0 AND abs(size - 1) > 0.01) AS not_unit,
    count(*) FILTER (len({words("text_chunk")}) = 0) AS no_text,
    count(*) FILTER (metadata.doc_id IS NULL OR metadata.chunk_id IS NULL) AS no_ids,
    count(*) FILTER (id <> metadata.doc_id || ':' || metadata.chunk_id) AS id_mismatches,
    count(*) FILTER (coalesce(metadata.source_path, '') = '') AS no_path
FROM stored_records LEFT JOIN sizes USING (collection_name, id)
GROUP BY collection_name
"""

CHUNK_SEQUENCE_AUDIT_SQL = """
SELECT collection_name, doc_id,
    count(*) AS record_count,
    count(*) - count(chunk_id) AS unnumbered,
    min(chunk_id) AS first_chunk,
    max(chunk_id) AS last_chunk,
    greatest(max(chunk_id), 0) - count(DISTINCT chunk_id) FILTER (chunk_id >= 1) AS missing,
    count(chunk_id) - count(DISTINCT chunk_id) AS repeated,
    list_sort(list(coalesce(chunk_id, 0))) = range(1, count(*) + 1) AS contiguous
FROM (SELECT collection_name, metadata.doc_id, metadata.chunk_id FROM stored_records)
WHERE doc_id IS NOT NULL
GROUP BY collection_name, doc_id
"""

VOCABULARY_COVERAGE_SQL = f"""
WITH occurrences AS (
    SELECT *, token IN (SELECT token FROM encoder_vocab WHERE {is_valid_vector_sql("weights")}) AS known
    FROM (SELECT collection_name, id, unnest({tokenize_sql("text_chunk")}) AS token FROM stored_records)
),
totals AS (
    SELECT collection_name, count(token) AS token_count, count(*) FILTER (NOT known) AS unknown_count,
        count(DISTINCT id) - count(DISTINCT id) FILTER (known) AS blind_records
    FROM stored_records LEFT JOIN occurrences USING (collection_name, id)
    GROUP BY collection_name
),
commonest AS (
    SELECT collection_name, list(token ORDER BY uses DESC, token)[:10] AS top_unknown
    FROM (SELECT collection_name, token, count(*) AS uses FROM occurrences WHERE NOT known GROUP BY ALL)
    GROUP BY collection_name
)
SELECT totals.*, coalesce(top_unknown, []) AS top_unknown FROM totals LEFT JOIN commonest USING (collection_name)
"""

REBUILT_PAPERS_SQL = f"""
WITH chunks AS (
    SELECT collection_name, id, metadata.doc_id, metadata.chunk_id::HUGEINT AS number, {words("text_chunk")} AS own
    FROM stored_records WHERE metadata.doc_id IS NOT NULL AND metadata.chunk_id IS NOT NULL
),
seams AS (
    SELECT *, coalesce(
        number = lag(number) OVER paper + 1 AND len(own) >= 50 AND own[:50] = (lag(own) OVER paper)[-50:],
        false) AS continues
    FROM chunks
    WINDOW paper AS (PARTITION BY collection_name, doc_id ORDER BY number, id)
),
papers AS (
    SELECT collection_name, doc_id, count(*) AS chunk_count, count(*) FILTER (NOT continues) - 1 AS broken_seams,
        flatten(list(CASE WHEN continues THEN own[51:] ELSE own END ORDER BY number, id)) AS word_list
    FROM seams GROUP BY ALL
)
SELECT * EXCLUDE (word_list), len(word_list) AS word_count, {joined("word_list")} AS full_text FROM papers
"""

RELATED_PAPERS_SQL = f"WITH {RELATED_PAPERS_CTE} SELECT * FROM relatives"

PAPER_THEMES_SQL = f"""
WITH RECURSIVE {RELATED_PAPERS_CTE},
links AS (
    SELECT collection_name, doc_id, related_doc_id AS other FROM relatives WHERE distance <= 0.4
    UNION
    SELECT collection_name, related_doc_id, doc_id FROM relatives WHERE distance <= 0.4
),
reached AS (
    SELECT collection_name, doc_id AS origin, doc_id FROM papers
    UNION
    SELECT collection_name, origin, other FROM reached JOIN links USING (collection_name, doc_id)
),
themes AS (
    SELECT collection_name, origin, min(doc_id) AS theme_id, count(*) AS theme_size FROM reached GROUP BY ALL
)
SELECT themes.collection_name, origin AS doc_id, theme_id, theme_size, count(other) AS link_count
FROM themes LEFT JOIN links ON links.collection_name = themes.collection_name AND links.doc_id = origin
GROUP BY ALL
"""
