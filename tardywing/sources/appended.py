"""An append-only Parquet table with small-file compaction that is transparent to readers."""

import logging
import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tardywing.session import get_parallelism, run_concurrently, create_small_df
from tardywing.sources.datasets import SMALL_ROW_GROUP_OPTIONS
from tardywing.sources.files import (
    ManagedFolder,
    get_data_file_sizes,
    read_marker,
    write_marker,
)

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


class AppendOnlyTable:
    """A single-writer table in which each write goes to a new folder and is committed through a manifest.

    The manifest maps each active folder to its active files, or to null if all are active. Commits alternate
    between two marker files, so readers see every row exactly once even if the writer is interrupted.

    Obsolete files are deleted only if this instance wrote them. Files from previous runs are logged and left
    to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own: dict[str, ManagedFolder] = {}

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read(self._manifest()["folders"])

    def last_batch(self) -> int:
        """Return the last appended batch number, or -1 if there is none."""
        return self._manifest()["last_batch"]

    def is_empty(self) -> bool:
        """Return whether the table has no active files."""
        return not self._manifest()["folders"]

    def append(self, rows: DataFrame, batch_no: int) -> None:
        """Append a batch idempotently, skipping it if already committed. Batch numbers must increase."""
        manifest = self._manifest()
        if batch_no > manifest["last_batch"]:
            self._commit(
                manifest,
                folders={**manifest["folders"], self._write(rows): None},
                last_batch=batch_no,
            )

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        arrange: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> None:
        """Compact files smaller than half of ``target_bytes``. Rerunning without new batches is a no-op.

        By default, adjacent files are merged up to the target size, with one task per group. If given,
        ``arrange`` instead repartitions the rows of all small files into the requested number of files.
        """
        manifest = self._manifest()
        compaction_state = [manifest["last_batch"], target_bytes]
        if manifest["compacted"] == compaction_state:
            return
        small_files, retained_files, small_file_sizes = {}, {}, {}
        for folder, manifest_files in manifest["folders"].items():
            file_sizes = get_data_file_sizes(self.spark, f"{self.path}/{folder}")
            active_files = manifest_files or list(file_sizes)
            if small_names := [
                name for name in active_files if 2 * file_sizes[name] < target_bytes
            ]:
                small_files[folder] = small_names
                small_file_sizes |= {
                    f"{folder}/{name}": file_sizes[name] for name in small_names
                }
            if len(small_names) < len(active_files):
                retained_files[folder] = (
                    sorted(set(active_files) - set(small_names))
                    if small_names
                    else manifest_files
                )
        num_files = math.ceil(sum(small_file_sizes.values()) / target_bytes)
        if num_files < len(small_file_sizes):
            if arrange:
                compacted_folders = [
                    self._write(arrange(self._read(small_files), num_files))
                ]
            else:
                group_dfs = [
                    self._read_paths(group).coalesce(1)
                    for group in _group_files_by_size(
                        small_file_sizes, num_files, target_bytes
                    )
                ]
                compacted_folders = run_concurrently(
                    self.spark, self._write, group_dfs, get_parallelism(self.spark)
                )
            self._commit(
                manifest,
                folders={**retained_files, **dict.fromkeys(compacted_folders)},
                compacted=compaction_state,
            )
            for folder, small_names in small_files.items():
                self._retire(folder, small_names if folder in retained_files else None)

    def clear(self) -> None:
        """Truncate the table without resetting the batch number."""
        manifest = self._manifest()
        self._commit(manifest, folders={})
        for folder in manifest["folders"]:
            self._retire(folder)

    def _read(self, folders: dict[str, list[str] | None]) -> DataFrame:
        return self._read_paths(
            [
                f"{folder}/{name}"
                for folder, names in folders.items()
                for name in names or [""]
            ]
        )

    def _read_paths(self, relative_paths: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{path}" for path in relative_paths]
        reader = self.spark.read.schema(self.schema)
        return (
            reader.parquet(*paths)
            if paths
            else create_small_df(self.spark, [], self.schema)
        )

    def _write(self, rows: DataFrame) -> str:
        folder = ManagedFolder(self.spark, self.path)
        rows.select(*self.schema.names).write.options(
            **SMALL_ROW_GROUP_OPTIONS
        ).parquet(folder.path)
        self._own[folder.name] = folder
        return folder.name

    def _retire(self, folder: str, file_names: list[str] | None = None) -> None:
        if folder in self._own:
            (self._own[folder] if file_names else self._own.pop(folder)).remove(
                file_names
            )
        else:
            logger.info(
                "no longer part of the table: %s in %s/%s",
                file_names or "all files",
                self.path,
                folder,
            )

    def _manifest(self) -> dict[str, Any]:
        manifests = [read_marker(self.spark, self._marker(slot)) for slot in (0, 1)]
        empty_manifest = {
            "version": 0,
            "last_batch": -1,
            "compacted": None,
            "folders": {},
        }
        return max(
            filter(None, manifests),
            key=lambda manifest: manifest["version"],
            default=empty_manifest,
        )

    def _commit(self, manifest: dict[str, Any], **changes: Any) -> None:
        version = manifest["version"] + 1
        write_marker(
            self.spark,
            self._marker(version),
            {**manifest, **changes, "version": version},
        )

    def _marker(self, version: int) -> str:
        return f"{self.path}/_manifest-{version % 2}.json"


def _group_files_by_size(
    file_sizes: dict[str, int], num_groups: int, target_bytes: int
) -> list[list[str]]:
    """Split paths, in order, into about ``num_groups`` even groups, or more if one would exceed ``target_bytes``."""
    groups = [[]]
    group_bytes = 0
    avg_group_bytes = sum(file_sizes.values()) / num_groups
    for path, size in file_sizes.items():
        if group_bytes >= avg_group_bytes or group_bytes + size > target_bytes:
            groups.append([])
            group_bytes = 0
        groups[-1].append(path)
        group_bytes += size
    return groups
