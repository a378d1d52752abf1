"""Access to the shared storage that holds the workspace, from the driver or executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

from urllib.parse import urlparse


def filesystem_for(path: str):
    """``(pyarrow FileSystem, path within it)`` for a local path, ``file:`` URI or remote URI."""
    from pyarrow import fs as pafs

    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), (parsed.path if parsed.scheme else path)
    return pafs.FileSystem.from_uri(path)


def exists(path: str) -> bool:
    from pyarrow import fs as pafs

    filesystem, local = filesystem_for(path)
    return filesystem.get_file_info(local).type != pafs.FileType.NotFound


def is_dir(path: str) -> bool:
    from pyarrow import fs as pafs

    filesystem, local = filesystem_for(path)
    return filesystem.get_file_info(local).type == pafs.FileType.Directory


# Executors may not have this package installed; ship this module's code with
# the tasks that run it instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
