"""Cluster setup for the corpus operators: code distribution and staging of intermediate results."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from partwise.runtime.scratch import materialize, shared_folder, temporary_folder

Store = Callable[[DataFrame], DataFrame]

# A materialized result is never recomputed, so its shuffle files can be deleted once it is written.
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Limit the Arrow batch size, because several copies of each text batch are held off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts = weakref.WeakSet()
_shipping_lock = threading.Lock()


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames to shared storage, and clean up on exit."""
    with ExitStack() as stack:
        # This setting does not affect results, so concurrent staging contexts need no lock.
        if spark.conf.get(_RELEASE_SHUFFLES, None) is None:
            spark.conf.set(_RELEASE_SHUFFLES, True)
            stack.callback(spark.conf.unset, _RELEASE_SHUFFLES)
        yield partial(
            materialize, folder=stack.enter_context(temporary_folder(spark, purpose))
        )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers so they need no install, and limit the Arrow batch size.

    The limit stays set because results are evaluated lazily. An existing session value is kept.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    with _shipping_lock:
        if sc in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        folder, name = (
            shared_folder(spark).qualified(),
            f"{_PACKAGE}-{uuid.uuid4().hex}.zip",
        )
        folder.publish_bytes(name, buffer.getvalue())
        sc.addPyFile((folder / name).uri)
        _shipped_contexts.add(sc)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
