"""Single files on any storage that pyarrow can reach by URI, for code that runs in tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute path."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = uri.removeprefix("file:")
    # Hadoop's names for S3, which pyarrow does not know.
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def write_file(uri: str, chunks: Iterable[bytes]) -> None:
    """Write a file under another name and move it into place, so that readers and retries see whole files."""
    where, path = locate(uri)
    where.create_dir(path.rpartition("/")[0], recursive=True)
    draft = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with where.open_output_stream(draft) as out:
        for chunk in chunks:
            out.write(chunk)
    where.move(draft, path)


def file_names(uri: str) -> list[str]:
    """Names of the files in a folder; none when there is no such folder."""
    where, path = locate(uri)
    found = where.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return [info.base_name for info in found if info.is_file]


def read_file(uri: str) -> bytes:
    where, path = locate(uri)
    with where.open_input_stream(path) as file:
        return file.read()
