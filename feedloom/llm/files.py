"""Files in a folder that all machines share, read and written inside tasks."""

from __future__ import annotations

import mmap
import re
import shutil
import sys
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def shared_path(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI (``file:``, ``hdfs:``, ``s3:``)."""
    local = re.sub(r"^file:/*(?=/)", "", folder)
    return fs.FileSystem.from_uri(local)


def store_array(folder: str, name: str, values: np.ndarray) -> str:
    """Write an array to a new file and return its path.

    Every attempt of a task writes a file of its own, so a repeated task is harmless.
    """
    store, base = shared_path(folder)
    store.create_dir(base, recursive=True)
    path = f"{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(f"{base}/{path}", compression=None) as out:
        out.write(np.ascontiguousarray(values))
    return f"{folder}/{path}"


def mapped_array(path: str, dtype: str) -> np.ndarray:
    """A stored array mapped into memory.

    Where the shared folder is mounted, its file is mapped in place. From another
    store it is first copied to a temporary local file, whose space goes with the array.
    """
    store, name = shared_path(path)
    if store.get_file_info(name).size == 0:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return _mapped(name, dtype)
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(name, compression=None) as f:
        shutil.copyfileobj(f, copy, 1 << 22)
        copy.flush()
        return _mapped(copy.name, dtype)


def _mapped(name: str, dtype: str) -> np.ndarray:
    """A local file mapped into memory.

    From Python 3.13 on the file is closed again, so any number can be mapped.
    """
    closed = {"trackfd": False} if sys.version_info >= (3, 13) else {}
    with open(name, "rb") as file:
        return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, **closed), dtype)
