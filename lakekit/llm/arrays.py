"""Number arrays in a folder that all workers see.

Workers on a mounted folder map the files into memory, so that those of one machine
share a single copy and read only the pages they need.  In other stores they read the
file.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array; a task that runs again replaces the file as a whole."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).view(np.uint8).data)
    store.move(part, f"{path}/{name}")


def load(folder: str, name: str, dtype: type) -> np.ndarray:
    """The array written under ``name``, mapped into memory where the store allows it."""
    store, path = fs.FileSystem.from_uri(folder)
    if not store.get_file_info(f"{path}/{name}").size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype=dtype, mode="r")
    with store.open_input_file(f"{path}/{name}") as source:
        return np.frombuffer(source.read(), dtype=dtype)
