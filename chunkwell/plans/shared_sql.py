"""DuckDB expressions and CTEs shared by the plans' reference SQL.

These favor clarity over scalability. CTEs omit the WITH keyword so they can be combined in a
single WITH clause.
"""

from chunkwell.settings import DEFAULT_COLLECTION, DEFAULT_QUESTION

# The 29 whitespace characters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalize_whitespace_sql(text: str) -> str:
    return f"trim(regexp_replace({text}, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


def words(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[^{WHITESPACE_CHARS}]+')"


def joined(word_list: str) -> str:
    return f"coalesce(array_to_string({word_list}, ' '), '')"


def tokenize_sql(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '\p{{L}}+')"


def snippet_sql(text: str) -> str:
    normalized = normalize_whitespace_sql(f"coalesce({text}, '')")
    return f"CASE WHEN length({normalized}) <= 220 THEN {normalized} ELSE rtrim(left({normalized}, 217), ' ') || '...' END"


def is_valid_vector_sql(vector: str) -> str:
    return f"coalesce(len({vector}) = 384 AND len(list_filter({vector}, lambda x: isfinite(x))) = 384, false)"


def l2_norm_sql(vector: str) -> str:
    return f"sqrt(coalesce(list_sum(list_transform({vector}::DOUBLE[], lambda x: x * x)), 0))"


def raw_distance_sql(left: str, right: str) -> str:
    a, b = f"{left}::DOUBLE[]", f"{right}::DOUBLE[]"
    norm_product = f"sqrt(list_dot_product({a}, {a}) * list_dot_product({b}, {b}))"
    return f"greatest(coalesce(1 - list_dot_product({a}, {b}) / nullif({norm_product}, 0), 1), 0)"


def rounded_distance_sql(left: str, right: str) -> str:
    return f"round({raw_distance_sql(left, right)}, 6)"


def build_chunks_cte(
    name: str,
    source: str,
    text_column: str,
    chunk_size: str = "500",
    overlap: str = "50",
) -> str:
    """Build CTEs that split ``text_column`` of ``source`` into sliding word windows, one row per chunk."""
    return f"""
{name}_starts AS (
    SELECT *, unnest(range(0, len(word_list), {chunk_size} - {overlap})) AS start
    FROM (SELECT * EXCLUDE ({text_column}), {words(text_column)} AS word_list FROM {source})
),
{name} AS (
    SELECT * EXCLUDE (word_list, start),
        start // ({chunk_size} - {overlap}) + 1 AS chunk_id,
        start + 1 AS first_word,
        least({chunk_size}, len(word_list) - start) AS word_count,
        {joined(f"word_list[start + 1 : start + {chunk_size}]")} AS text_chunk
    FROM {name}_starts
    WHERE start = 0 OR start + {overlap} < len(word_list)
)"""


def build_doc_id_cte(name: str, source: str) -> str:
    """Build CTEs that add a ``doc_id``, derived from ``source_path``, to each row of ``source``."""
    return rf"""
{name}_paths AS (SELECT DISTINCT source_path, {strip("source_path")} AS path FROM {source}),
{name}_locations AS (
    SELECT *, CASE WHEN regexp_matches(path, '^[A-Za-z][A-Za-z0-9+.-]*:')
        THEN regexp_replace(split_part(split_part(path, '#', 1), '?', 1), '^[^:]*:(//[^/]*)?', '')
        ELSE path END AS location
    FROM {name}_paths
),
{name}_names AS (
    SELECT *, list_filter(
        string_split(
            CASE WHEN lower(split_part(path, ':', 1)) IN ('http', 'https', 'ftp')
                THEN regexp_replace(location, ';[^/]*$', '') ELSE location END,
            '/'),
        lambda segment: segment NOT IN ('', '.'))[-1] AS file_name
    FROM {name}_locations
),
{name} AS (
    SELECT given.*,
        coalesce(regexp_replace(file_name, '(?s)^(.+)\.[^.]+$', '\1') || '-', '') || left(sha1(path), 8) AS doc_id
    FROM {source} given LEFT JOIN {name}_names USING (source_path)
)"""


def build_unit_vectors_cte(name: str, texts: str, components: str) -> str:
    """Build CTEs that sum the (``place``, ``value``) rows of ``components`` into an L2-normalized ``embedding`` per text."""
    return f"""
{name}_sums AS (
    SELECT text, list(coalesce(value, 0) ORDER BY place) AS total, sqrt(coalesce(sum(value * value), 0)) AS size
    FROM (SELECT text, unnest(range(1, 385)) AS place FROM {texts})
    LEFT JOIN (SELECT text, place, sum(value)::DOUBLE AS value FROM {components} GROUP BY ALL) USING (text, place)
    GROUP BY text
),
{name} AS (
    SELECT text, list_transform(total, lambda x: CASE WHEN size = 0 THEN 0 ELSE x / size END)::FLOAT[] AS embedding
    FROM {name}_sums
)"""


def embedded(name: str, source: str, text_column: str = "text_chunk") -> str:
    """Build CTEs that add ``embedding`` and ``known_tokens`` to ``source`` using the vocabulary model."""
    text_hash = f"md5(coalesce({text_column}, ''))"
    return f"""
{name}_texts AS (SELECT DISTINCT {text_hash} AS text, {tokenize_sql(text_column)} AS token_list FROM {source}),
{name}_uses AS (
    SELECT text, uses, weights
    FROM (SELECT text, token, count(*) AS uses
          FROM (SELECT text, unnest(token_list) AS token FROM {name}_texts) GROUP BY ALL)
    JOIN (SELECT * FROM encoder_vocab WHERE {is_valid_vector_sql("weights")}) USING (token)
),
{name}_parts AS (SELECT text, unnest(range(1, 385)) AS place, uses * unnest(weights)::DOUBLE AS value FROM {name}_uses),
{build_unit_vectors_cte(f"{name}_vectors", f"{name}_texts", f"{name}_parts")},
{name} AS MATERIALIZED (
    SELECT given.*, coalesce(known, 0)::BIGINT AS known_tokens, vectors.embedding
    FROM {source} given
    JOIN {name}_vectors vectors ON vectors.text = {text_hash}
    LEFT JOIN (SELECT text, sum(uses) AS known FROM {name}_uses GROUP BY text) counts ON counts.text = vectors.text
)"""


VALID_RECORDS_CTE = f"usable_records AS MATERIALIZED (SELECT * FROM stored_records WHERE {is_valid_vector_sql('embedding')})"
SAVED_SEARCHES_CTE = f"saved_searches AS MATERIALIZED (SELECT * FROM query_vectors WHERE {is_valid_vector_sql('embedding')})"

NUMBERED_CHUNKS_CTE = f"""
{build_doc_id_cte("identified_chunks", "raw_chunks")},
numbered_chunks AS (
    SELECT row_no, doc_id || ':' || row_number() OVER paper AS id, doc_id, row_number() OVER paper AS chunk_id,
        source_path, coalesce(text_chunk, '') AS text_chunk
    FROM identified_chunks
    WINDOW paper AS (PARTITION BY doc_id ORDER BY row_no)
)"""

LOAD_ROWS_CTE = r"""
load_rows AS (
    SELECT DISTINCT * EXCLUDE (chunk_id),
        CASE WHEN regexp_full_match(chunk_id, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND abs(try_cast(chunk_id AS DOUBLE)) < 1e15
            THEN try_cast(trunc(try_cast(chunk_id AS DOUBLE)) AS BIGINT) END AS chunk_id
    FROM chunk_loads
),
sound_rows AS (
    SELECT * REPLACE (coalesce(text_chunk, '') AS text_chunk), doc_id || ':' || chunk_id AS id
    FROM load_rows WHERE doc_id IS NOT NULL AND chunk_id IS NOT NULL
),
accepted_rows AS (
    SELECT * FROM sound_rows
    WHERE load_id NOT IN (SELECT load_id FROM load_rows WHERE doc_id IS NULL OR chunk_id IS NULL)
)"""


def build_upsert_cte(source: str) -> str:
    """Build CTEs for the latest row per key in ``source`` (``winners``) and the upsert result (``records_after``)."""
    return f"""
winners AS (
    SELECT * FROM {source}
    QUALIFY row_number() OVER (PARTITION BY collection_name, id ORDER BY loaded_at DESC, row_no DESC) = 1
),
{embedded("embedded_winners", "winners")},
records_after AS (
    SELECT collection_name, id, doc_id, chunk_id, source_path, text_chunk, embedding, load_id, row_no
    FROM embedded_winners
    UNION ALL
    SELECT collection_name, id, metadata.doc_id, metadata.chunk_id, metadata.source_path, text_chunk, embedding,
        NULL, NULL
    FROM stored_records ANTI JOIN winners USING (collection_name, id)
)"""


QUESTIONS_CTE = f"""
prepared AS (
    SELECT DISTINCT query_id, asked_at, coalesce(collection_name, '{DEFAULT_COLLECTION}') AS collection_name,
        coalesce(nullif({strip("query_text")}, ''), '{DEFAULT_QUESTION}') AS query_text
    FROM questions
),
{embedded("asked", "prepared", "query_text")}"""


def build_ranking_cte(name: str, records: str, questions: str = "asked") -> str:
    """Build a CTE that ranks every record in each question's collection by cosine ``distance``."""
    return f"""
{name} AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, id) AS rank
    FROM (
        SELECT query_id, collection_name, id, {raw_distance_sql("q.embedding", "r.embedding")} AS raw_distance,
            round(raw_distance, 6) AS distance
        FROM {questions} q JOIN {records} r USING (collection_name)
    )
)"""


HITS_CTE = f"""
{QUESTIONS_CTE}, {VALID_RECORDS_CTE}, {build_ranking_cte("ranked", "usable_records")},
hits AS (SELECT * FROM ranked JOIN stored_records USING (collection_name, id) WHERE rank <= 10)"""
