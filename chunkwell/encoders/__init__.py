"""Encoders map texts to unit vectors on the executors, without network access."""

from chunkwell.encoders.base import Encoder
from chunkwell.encoders.hashing import HashingEncoder
from chunkwell.encoders.pretrained import ModelEncoder, onnx_encoder
from chunkwell.encoders.vocabulary import VocabularyEncoder

__all__ = [
    "Encoder",
    "HashingEncoder",
    "ModelEncoder",
    "VocabularyEncoder",
    "onnx_encoder",
]
