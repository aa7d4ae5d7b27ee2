"""The encoder protocol and shared argument validation."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

from chunkwell.settings import BATCH_SIZE


class Encoder(Protocol):
    """Text encoder interface. Chunks and queries must be embedded by encoders with the same ``name``."""

    name: str
    dimension: int

    def embed(
        self, df: DataFrame, text: str = "text_chunk", batch_size: int = BATCH_SIZE
    ) -> DataFrame:
        """Add an ``embedding`` column with the unit vector of the full ``text``. Null text is treated as empty.

        Texts are encoded ``batch_size`` at a time, which bounds memory use and does not affect the vectors.
        """


def check_batch_size(batch_size: int) -> None:
    if batch_size < 1:
        raise ValueError(f"batch size must be at least 1, got {batch_size}")
