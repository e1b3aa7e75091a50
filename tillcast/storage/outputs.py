"""Staged replacement of one or more outputs, so readers never see a partially written output."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillcast.storage import files

_VERSION_FILE = "_version.json"

# Prevents threads that share a folder from treating each other's in-progress swaps as abandoned.
_SWAP_LOCK = threading.RLock()


@contextmanager
def replacing_together(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder and, on success, swap all staged outputs into `folder`.

    On failure, including during the swap, all previous outputs stay live. If the process crashes
    mid-swap, `recover_pending_swaps` completes the swap. Nothing is deleted: previous outputs are
    archived under `_previous`, where they can be restored or expired.
    """
    version = uuid.uuid4().hex
    staging_folder = f"{folder}/_drafts/{version}"
    yield staging_folder
    for name in _list_staged_outputs(spark, folder, version):
        files.write_json_atomic(
            spark, f"{staging_folder}/{name}/{_VERSION_FILE}", version
        )
    with _SWAP_LOCK:
        recover_pending_swaps(spark, folder)
        _swap_outputs(spark, folder, version)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for replacing a single output. See `replacing_together`."""
    folder, _, name = path.rpartition("/")
    with replacing_together(spark, folder) as staging_folder:
        yield f"{staging_folder}/{name}"


def recover_pending_swaps(spark: SparkSession, folder: str) -> None:
    """Complete swaps interrupted by a writer crash. Only the next writer may call this."""
    with _SWAP_LOCK:
        for marker_file in files.list_names(spark, f"{folder}/_swaps", ".json"):
            version = marker_file.removesuffix(".json")
            for path, new_path in _remaining_moves(spark, folder, version):
                files.rename(spark, path, new_path)
            _mark_swap_complete(spark, folder, version)


def get_output_version(spark: SparkSession, path: str) -> str | None:
    """Return a token that changes on each replacement, or None if the output was never written."""
    return files.read_json(spark, f"{path}/{_VERSION_FILE}")


def _swap_outputs(spark: SparkSession, folder: str, version: str) -> None:
    files.write_json_atomic(spark, f"{folder}/_swaps/{version}.json", "under way")
    rollback_moves = []
    try:
        for path, new_path in _remaining_moves(spark, folder, version):
            files.rename(spark, path, new_path)
            rollback_moves.append((new_path, path))
    except Exception:
        for path, old_path in reversed(rollback_moves):
            files.rename(spark, path, old_path)
        _mark_swap_complete(spark, folder, version)
        raise
    _mark_swap_complete(spark, folder, version)


def _list_staged_outputs(spark: SparkSession, folder: str, version: str) -> list[str]:
    names = files.list_names(spark, f"{folder}/_drafts/{version}")
    return [name for name in names if not name.startswith("_")]


def _remaining_moves(
    spark: SparkSession, folder: str, version: str
) -> Iterator[tuple[str, str]]:
    for name in _list_staged_outputs(spark, folder, version):
        if files.exists(spark, f"{folder}/{name}"):
            yield f"{folder}/{name}", f"{folder}/_previous/{version}/{name}"
        yield f"{folder}/_drafts/{version}/{name}", f"{folder}/{name}"


def _mark_swap_complete(spark: SparkSession, folder: str, version: str) -> None:
    files.rename(
        spark, f"{folder}/_swaps/{version}.json", f"{folder}/_previous/{version}.json"
    )
