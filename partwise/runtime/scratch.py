"""Scratch space that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from partwise.errors import ConfigurationError
from partwise.runtime.paths import StoragePath
from partwise.runtime.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stacks: list[ExitStack] = []
_local_folders: list[tempfile.TemporaryDirectory] = []


def shared_folder(spark: SparkSession) -> StoragePath:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder, which
    is removed when the program ends.
    """
    uri = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not uri:
        if not is_local(spark):
            raise ConfigurationError(
                f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        uri = f"file:{_local_folder().name}"
    return StoragePath(spark, uri)


def new_folder(spark: SparkSession, purpose: str) -> StoragePath:
    """Create a uniquely named folder in the shared folder.

    It is retained so that lazy results can read it, unless created within ``discarding_scratch``.
    """
    folder, cleanup = _make_folder(shared_folder(spark), purpose)
    on_discard(cleanup)
    return folder


@contextmanager
def temporary_folder(
    spark: SparkSession, purpose: str, parent: StoragePath | None = None
) -> Iterator[StoragePath]:
    """Create a folder that is removed when the ``with`` block exits, even on failure.

    It is created in the shared folder by default. Pass ``parent`` if its files will be moved
    there by renaming.
    """
    folder, cleanup = _make_folder(parent or shared_folder(spark), purpose)
    try:
        yield folder
    finally:
        cleanup()


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """On exit, remove the scratch folders and warehouses created within the block.

    Consume results inside the block. It applies to all threads, so use only one at a time.
    """
    with ExitStack() as stack:
        _cleanup_stacks.append(stack)
        try:
            yield
        finally:
            _cleanup_stacks.remove(stack)


def on_discard(cleanup: Callable[[], object]) -> None:
    """Run ``cleanup`` at the end of the enclosing ``discarding_scratch`` block, if there is one."""
    if _cleanup_stacks:
        _cleanup_stacks[-1].callback(cleanup)


def materialize(rows: DataFrame, folder: StoragePath | None = None) -> DataFrame:
    """Compute ``rows`` once, write them as Parquet to shared storage and read them back.

    This truncates lineage and gives Spark accurate size statistics: a later join broadcasts the
    result only if it is under the broadcast threshold, and can otherwise split skewed partitions.
    """
    spark = rows.sparkSession
    target = (folder or new_folder(spark, "intermediate")) / uuid.uuid4().hex
    rows.write.parquet(target.uri)
    return spark.read.schema(rows.schema).parquet(target.uri)


def _local_folder() -> tempfile.TemporaryDirectory:
    if not _local_folders:
        _local_folders.append(tempfile.TemporaryDirectory(prefix="partwise-"))
        atexit.register(_local_folders[-1].cleanup)
    return _local_folders[0]


def _make_folder(
    parent: StoragePath, purpose: str
) -> tuple[StoragePath, Callable[[], object]]:
    """Create a folder and return it with a cleanup callback.

    These folders are the only paths that the library deletes directly.
    """
    folder = (parent / f"{purpose}-{uuid.uuid4().hex}").qualified().make_folder()
    return folder, lambda: folder.file_system.delete(folder.hadoop_path, True)
