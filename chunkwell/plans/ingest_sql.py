"""Reference SQL for the plans in ``plans.ingest`` that can be expressed in SQL."""

from chunkwell.plans.shared_sql import build_chunks_cte, normalize_whitespace_sql, words

INGESTED_FILES = r"""
SELECT path, octet_length(content) AS size_bytes, sha1(content) AS content_sha1
FROM pdf_files
WHERE regexp_full_match(path, 'file:/corpus/pdfs/[^_./][^/]*\.pdf') AND octet_length(content) IS DISTINCT FROM 0
"""

CLEANED_PAPERS = rf"""
SELECT path,
    trim(regexp_replace(raw_text, '[\x09-\x0D ]+', ' ', 'g'), ' ') AS clean_text,
    {normalize_whitespace_sql("raw_text")} AS normalized_text,
    len({words("raw_text")}) AS word_count
FROM paper_texts
"""

NORMALIZED_RECORDS = f"""
SELECT collection_name, id, {normalize_whitespace_sql("text_chunk")} AS normalized_text,
    normalized_text IS DISTINCT FROM text_chunk AS ragged
FROM stored_records
"""

PAPER_WINDOWS = f"""
WITH {build_chunks_cte("windows", "paper_texts", "raw_text")}
SELECT path AS source_path, chunk_id, first_word, word_count, text_chunk FROM windows
"""

STORED_WINDOWS = f"SELECT source_path, chunk_id, text_chunk FROM ({PAPER_WINDOWS})"

CHUNKS_IN_ORDER = "SELECT row_number() OVER (ORDER BY row_no) AS position, source_path, text_chunk FROM raw_chunks"

CHUNKING_COSTS = f"""
WITH settings(chunk_size, overlap) AS (VALUES (125, 0), (250, 25), (500, 50), (500, 100), (1000, 100)),
trials AS (SELECT * FROM paper_texts, settings),
{build_chunks_cte("windows", "trials", "raw_text", "chunk_size", "overlap")}
SELECT chunk_size::BIGINT AS chunk_size, overlap::BIGINT AS overlap,
    count(DISTINCT path) AS paper_count,
    count(path) AS chunk_count,
    coalesce(sum(word_count), 0)::BIGINT AS stored_words,
    count(*) FILTER (word_count * 2 < chunk_size) AS short_chunks,
    coalesce(max(chunk_id), 0) AS most_chunks
FROM settings LEFT JOIN windows USING (chunk_size, overlap)
GROUP BY ALL
"""
