"""Locate tokenizer files and broadcast them to the executors."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

_MAX_FILE_BYTES = 256 * 1024 * 1024


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a file's contents as bytes. The file only needs to exist on the driver."""
    if os.path.getsize(path) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
