"""Defaults that stored collections and their clients depend on."""

# Client-facing names, and the question used when the caller provides none.
DEFAULT_COLLECTION = "academic_papers_collection"
SEARCH_TOOL = "search_academic_papers"
DEFAULT_QUESTION = "¿Qué metodologías se usan para procesar series de tiempo?"

# Key columns that uniquely identify a record or a paper across collections.
RECORD_KEY = ["collection_name", "id"]
PAPER_KEY = ["collection_name", "doc_id"]

# Chunk size and overlap between consecutive chunks, in words.
CHUNK_SIZE = 500
CHUNK_OVERLAP = 50

# Distance metric, embedding dimension and number of texts per encoder batch.
METRIC = "cosine"
EMBEDDING_DIM = 384
BATCH_SIZE = 100

# Maximum distance at which two texts are considered semantically similar.
DISTANCE_THRESHOLD = 0.4

# Number of hits per answer, and their display formatting.
TOP_K = 10
SNIPPET_LENGTH = 220
DISPLAY_DECIMALS = 4
NOT_AVAILABLE = "n/a"
