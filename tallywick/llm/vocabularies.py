"""Locate tokenizer files and load them once per Python worker."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

Loaded = TypeVar("Loaded")


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(
    spark: SparkSession, path: str, load: Callable[[bytes], Loaded]
) -> Callable[[], Loaded]:
    """Broadcast a local vocabulary file and return a getter that lazily calls ``load(content)`` in tasks.

    Executors do not need access to the file. Python workers retain broadcast values between tasks,
    so the loaded tokenizer and its caches are reused.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_load() -> Loaded:
        if "loaded" not in broadcast.value:
            broadcast.value["loaded"] = load(broadcast.value["content"])
        return broadcast.value["loaded"]

    return get_or_load
