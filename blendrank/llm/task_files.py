"""Read and write binary files directly from Spark tasks, on any file system that PyArrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from blendrank.sources import files

_BUFFER_BYTES = 1 << 20

# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def arrow_uri(uri: str) -> str:
    """Convert a Spark URI to its PyArrow equivalent. PyArrow reads its credentials from the host environment."""
    scheme, colon, rest = uri.partition(":")
    if scheme.lower().startswith("wasb"):
        # PyArrow parses the part before the @ as the container only for the dfs endpoint.
        rest = rest.replace(".blob.core.windows.net", ".dfs.core.windows.net", 1)
    return _ARROW_SCHEMES.get(scheme.lower(), scheme) + colon + rest


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise if the folder is not empty, to avoid overwriting data."""
    if files.children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = files.get_qualified_uri(spark, folder)
    file_system, path = FileSystem.from_uri(arrow_uri(uri))
    file_system.create_dir(path)
    return uri


@contextmanager
def whole_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. A failed attempt leaves at most a hidden file."""
    file_system, folder = FileSystem.from_uri(arrow_uri(folder_uri))
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    file_system.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(arrow_uri(uri))
    return file_system.open_input_file(path)
