"""Extract article text from raw web pages. Pages are processed independently, so no shuffle is needed."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwell.llm.frames import limit_batch_bytes
from chunkwell.llm.kernels.tag_ratios import extract_article_text


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add the main ``text`` extracted from each row's full ``html``, and its length ``n_chars`` in code points.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Malformed markup is parsed on a best-effort basis. A page that is
    null, empty or entirely boilerplate produces an empty string.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [extract_article_text(page.as_py()) for page in batch], pa.string()
            )

    limit_batch_bytes(pages_df)
    extracted_df = pages_df.withColumn("text", extract.asNondeterministic()("html"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
