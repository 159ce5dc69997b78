"""Publish output folders via staging, without exposing partial writes or losing data.

An output is written to a sibling staging folder that readers ignore, then moved to its target path.
Each output contains a marker file, and only folders with that marker are ever replaced. The
previous output is not deleted: it is backed up under ``_replaced`` in the same parent folder, and
cleanup is left to its owner.

Replacing an output therefore takes two moves, and a job can be killed between them. The staging
and backup folders share a commit ID in their names. If both exist and the target path does not,
the replacement is incomplete and the backup is still the current output.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from comarca.folders import Folder

OUTPUT_MARKER = "_COMARCA_OUTPUT"
COMPLETE_MARKER = "_SUCCESS"
BACKUP_FOLDER = "_replaced"
_STAGING_PREFIX = "_staging-"

# Spark writer options. Object stores move files one by one, so write _SUCCESS only after the move.
NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty staging folder and move it to ``path`` if the block exits without error.

    The previous output stays readable until then, including inside the block, and after a failure.
    Any other data at ``path``, such as a file or another application's table, raises
    ``FileExistsError`` and is left unchanged.
    """
    target = Folder(spark, path)
    _check_folder_ownership(target, OUTPUT_MARKER)
    commit_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex}"
    staging = target.beside(_STAGING_PREFIX + commit_id)
    with staging.temporarily():
        try:
            yield staging.path
        finally:
            # Restore only after the block exits, since it may be reading from the backup location.
            _restore_backup(target)
        staging.write(OUTPUT_MARKER)
        if target.has("."):
            _replace(target, staging, commit_id)
        else:
            staging.move_to(target)
    target.write(COMPLETE_MARKER)


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the path of its backup if a replacement is incomplete."""
    backup = _find_pending_backup(Folder(spark, path))
    return backup.path if backup else path


def repair_outputs(spark: SparkSession, out_dir: str) -> list[str]:
    """Restore outputs in ``out_dir`` or its subfolders whose replacement was interrupted.

    Returns the restored paths relative to ``out_dir``. Must not run while a job is writing there.
    Outputs that were deliberately deleted are not restored.
    """
    folder = Folder(spark, out_dir)
    backup_paths = folder.sizes(f"{BACKUP_FOLDER}/*") | folder.sizes(
        f"*/{BACKUP_FOLDER}/*"
    )
    outputs = sorted(
        "".join(path.rsplit(f"{BACKUP_FOLDER}/", 1)) for path in backup_paths
    )
    return [
        name for name in outputs if _restore_backup(Folder(spark, f"{out_dir}/{name}"))
    ]


def claim_folder(spark: SparkSession, path: str, marker: str) -> Folder:
    """Claim a new or empty folder by writing ``marker``, or reuse one that already has it."""
    folder = Folder(spark, path)
    _check_folder_ownership(folder, marker)
    if not folder.has(marker):
        folder.write(marker)
    return folder


def _check_folder_ownership(folder: Folder, marker: str) -> None:
    if not folder.has(marker) and not folder.is_vacant():
        raise FileExistsError(
            f"{folder.path} holds data of another origin; choose another folder."
        )


def _get_backup_folder(target: Folder, commit_id: str = "") -> Folder:
    return target.beside(f"{BACKUP_FOLDER}/{target.name()}/{commit_id}")


def _find_pending_backup(target: Folder) -> Folder | None:
    """Return the latest backup if the target is missing and its staged replacement is uncommitted."""
    if target.has(".") or not (
        commit_id := max(_get_backup_folder(target).sizes("[0-9]*"), default=None)
    ):
        return None
    is_pending = target.beside(_STAGING_PREFIX + commit_id).has(OUTPUT_MARKER)
    return _get_backup_folder(target, commit_id) if is_pending else None


def _restore_backup(target: Folder) -> bool:
    if backup := _find_pending_backup(target):
        backup.move_to(target)
    return backup is not None


def _replace(target: Folder, staging: Folder, commit_id: str) -> None:
    _check_folder_ownership(target, OUTPUT_MARKER)
    backup = _get_backup_folder(target, commit_id)
    target.move_to(backup)
    try:
        staging.move_to(target)
    except BaseException:
        backup.move_to(target)
        raise
