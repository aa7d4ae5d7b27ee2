"""Distributed inference with a user-supplied pretrained sentence encoder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.encoders.base import check_batch_size
from chunkwell.functions.matrices import to_list_array, normalize_rows
from chunkwell.settings import BATCH_SIZE, EMBEDDING_DIM
from chunkwell.sources.files import escape_glob

Model = Callable[[list[str]], np.ndarray]

# Number of token windows per forward pass of an ONNX model.
WINDOWS_PER_PASS = 32

# Broadcast size limit. Install larger models on the executors and load them through ``ModelEncoder``.
MAX_MODEL_BYTES = 512 << 20


class ModelEncoder:
    """Wrap any function that maps a list of texts to a matrix. ``load`` builds that function once per task."""

    def __init__(
        self, name: str, load: Callable[[], Model], dimension: int = EMBEDDING_DIM
    ) -> None:
        self.name = name
        self.dimension = dimension
        self._load = load

    def embed(
        self, df: DataFrame, text: str = "text_chunk", batch_size: int = BATCH_SIZE
    ) -> DataFrame:
        check_batch_size(batch_size)
        load, dimension = self._load, self.dimension

        @F.arrow_udf("array<float>")
        def run_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load()
            for batch in batches:
                vectors = np.empty((len(batch), dimension), dtype=np.float32)
                for start in range(0, len(batch), batch_size):
                    texts = batch.slice(start, batch_size).fill_null("").to_pylist()
                    embeddings = np.asarray(model(texts))
                    if (
                        embeddings.shape != (len(texts), dimension)
                        or not np.isfinite(embeddings).all()
                    ):
                        raise ValueError(
                            f"the model must give {dimension} finite numbers for each text"
                        )
                    vectors[start : start + batch_size] = normalize_rows(embeddings)
                yield to_list_array(vectors)

        return df.withColumn("embedding", run_model(text))


def onnx_encoder(
    spark: SparkSession,
    model_dir: str,
    dimension: int = EMBEDDING_DIM,
    window: int = 256,
) -> ModelEncoder:
    """Create a mean-pooling encoder from a transformer exported as ``model.onnx`` and ``tokenizer.json``.

    Both files are read from ``model_dir`` and broadcast. A text longer than ``window`` tokens is split
    into windows and pooled across all of them, so every token has equal weight and none is truncated.
    """
    files_df = spark.read.format("binaryFile").load(
        f"{escape_glob(model_dir)}/{{model.onnx,tokenizer.json}}"
    )
    contents = (
        files_df.filter(F.col("length") <= MAX_MODEL_BYTES)
        .toArrow()
        .sort_by("path")["content"]
        .to_pylist()
    )
    if len(contents) != 2:
        raise ValueError(
            f"{model_dir} must hold model.onnx and tokenizer.json, of at most {MAX_MODEL_BYTES} bytes"
        )
    broadcast_files = spark.sparkContext.broadcast(contents)

    def load_model() -> Model:
        import onnxruntime
        import tokenizers

        model_bytes, tokenizer_json = broadcast_files.value
        tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_content_tokens = window - tokenizer.num_special_tokens_to_add(False)
        options = onnxruntime.SessionOptions()
        # Spark sets this variable to the number of cores allocated to each task.
        options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
        session = onnxruntime.InferenceSession(
            model_bytes, options, ["CPUExecutionProvider"]
        )

        def sum_hidden_states(windows: list[list[int]]) -> np.ndarray:
            lengths = np.array([len(ids) for ids in windows])
            mask = np.arange(lengths.max()) < lengths[:, None]
            ids = np.zeros(mask.shape, dtype=np.int64)
            ids[mask] = np.concatenate(windows)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            hidden_states = session.run(
                None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
            )[0]
            return (mask[:, None, :].astype(hidden_states.dtype) @ hidden_states)[:, 0]

        def encode(texts: list[str]) -> np.ndarray:
            text_indices, windows = [], []
            for text_idx, text in enumerate(texts):
                encoding = tokenizer.encode(text, add_special_tokens=False)
                encoding.truncate(max_content_tokens)
                processed = tokenizer.post_process(encoding)
                text_windows = [
                    part.ids
                    for part in [processed, *processed.overflowing]
                    if len(part)
                ]
                text_indices += [text_idx] * len(text_windows)
                windows += text_windows
            sums = np.zeros((len(texts), dimension))
            for start in range(0, len(windows), WINDOWS_PER_PASS):
                batch = slice(start, start + WINDOWS_PER_PASS)
                np.add.at(sums, text_indices[batch], sum_hidden_states(windows[batch]))
            return sums

        return encode

    return ModelEncoder(
        f"onnx-{hashlib.sha256(b''.join(contents)).hexdigest()[:16]}",
        load_model,
        dimension,
    )
