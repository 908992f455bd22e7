"""Executor-side export of archived objects to files."""

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

# Spark ignores names that start with '_' or '.', and file systems reject some others. Any name not
# known to be safe is stored as this prefix followed by its hex-encoded UTF-8 bytes.
ESCAPE_MARK = "~"

# A name over this limit after escaping is stored as two escape marks plus its SHA-256 digest. A file
# with that hashed name in the `LONG_NAMES` folder contains the original name.
MAX_NAME_LENGTH = 240
LONG_NAMES = "_long_names"


def safe_name(name: str) -> str:
    escaped = (
        name
        if re.fullmatch("[A-Za-z0-9][A-Za-z0-9_.-]*", name)
        else ESCAPE_MARK + name.encode().hex()
    )
    return (
        escaped
        if len(escaped) <= MAX_NAME_LENGTH
        else 2 * ESCAPE_MARK + hashlib.sha256(name.encode()).hexdigest()
    )


def write_objects(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each FOLDER/NAME object under `root`. Each file is written atomically, so task retries are safe."""
    if root.startswith("file:"):
        filesystem, base_path = fs.LocalFileSystem(), root.removeprefix("file:")
    else:
        filesystem, base_path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))

    def write_atomically(folder: str, name: str, content: bytes) -> None:
        filesystem.create_dir(f"{base_path}/{folder}")
        temp_path = f"{base_path}/{folder}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        filesystem.move(temp_path, f"{base_path}/{folder}/{name}")

    for batch in batches:
        for key, content in zip(batch["object_key"], batch["file_bytes"]):
            names = key.as_py().split("/", 1)
            for name in names:
                if safe_name(name).startswith(2 * ESCAPE_MARK):
                    write_atomically(LONG_NAMES, safe_name(name), name.encode())
            write_atomically(*map(safe_name, names), content.as_py())
        yield batch.select(["object_key"])
