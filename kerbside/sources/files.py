"""Files opened by Python code on any executor, by a plain path or a URI of the store that holds them."""

from __future__ import annotations

import io

from pyarrow import fs

#: Records that follow each other are read from a store in parts of this size.
BUFFER_BYTES = 1 << 18


def store(path: str) -> tuple[fs.FileSystem, str]:
    """The store that ``path`` lies in, and its place there."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def opened(path: str) -> io.BufferedReader:
    held, at = store(path)
    return io.BufferedReader(held.open_input_file(at), BUFFER_BYTES)


def names(path: str, ending: str) -> list[str]:
    """The visible files in a folder whose names end in ``ending``, by name; none if ``path`` isn't a folder."""
    held, at = store(path)
    if held.get_file_info(at).type != fs.FileType.Directory:
        return []
    return sorted(f.base_name for f in held.get_file_info(fs.FileSelector(at)) if f.base_name.endswith(ending) and f.base_name[0] not in "._")
