"""NumPy arrays that one task publishes to the shared folder and any other task can memory-map.

This acts as an executor-to-executor broadcast. Unlike a Spark broadcast, it bypasses the
driver, and each worker loads only the parts it needs.
"""

import uuid
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs

# Cache limits. Memory-mapped parts only use address space; parts from unmounted storage are held in memory.
_MAPPED_PARTS = 4_096
_DOWNLOADED_PARTS = 32


class SharedArrays:
    """A folder of numbered parts, each a set of named one-dimensional arrays."""

    def __init__(self, folder: str):
        self.folder = folder
        self._open: dict[int, dict[str, np.ndarray]] = {}

    def __getstate__(self) -> dict:
        return {"folder": self.folder, "_open": {}}

    def publish(self, part_id: int, **arrays: np.ndarray | pa.Array) -> None:
        """Write a part atomically, so a retried task can safely overwrite it."""
        file_system, folder = self._locate()
        file_system.create_dir(folder)
        columns = {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
        batch = pa.record_batch(columns)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write(batch)
        file_system.move(temp_path, f"{folder}/{part_id}.arrow")

    def fetch(self, part_id: int) -> dict[str, np.ndarray]:
        """Load and cache a part as read-only arrays, memory-mapped if the folder is mounted locally."""
        if part_id not in self._open:
            is_local = isinstance(self._locate()[0], fs.LocalFileSystem)
            if len(self._open) >= (_MAPPED_PARTS if is_local else _DOWNLOADED_PARTS):
                # Parts are accessed cyclically, so evicting the newest entry causes the fewest cache misses.
                self._open.popitem()
            self._open[part_id] = {
                name: array.to_numpy() for name, array in self.read(part_id).items()
            }
        return self._open[part_id]

    def read(self, part_id: int) -> dict[str, pa.Array]:
        """Read a part as Arrow arrays, which may be nested or contain nulls. Unlike :meth:`fetch`, does not cache."""
        file_system, folder = self._locate()
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (pa.memory_map if is_local else file_system.open_input_file)(
            f"{folder}/{part_id}.arrow"
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return {name: batch[name].values for name in batch.schema.names}

    def _locate(self) -> tuple[fs.FileSystem, str]:
        if urlparse(self.folder).scheme in ("", "file"):
            return fs.LocalFileSystem(), self.folder.removeprefix("file:")
        return fs.FileSystem.from_uri(self.folder.replace("s3a://", "s3://", 1))
