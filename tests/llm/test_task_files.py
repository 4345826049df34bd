"""Test task file I/O. All buckets and accounts are fictitious and are never contacted."""

from types import SimpleNamespace

import pytest
from pyarrow.fs import FileSystem, LocalFileSystem

from blendrank.llm import task_files
from blendrank.llm.task_files import arrow_uri, open_file, whole_file


@pytest.mark.parametrize(
    ("uri", "kind", "path"),
    [
        ("s3a://bucket/a%20b?region=us-east-1", "s3", "bucket/a b"),
        ("S3N://bucket/a?region=us-east-1", "s3", "bucket/a"),
        ("wasbs://box@account.blob.core.windows.net/a/b", "abfs", "box/a/b"),
        ("file:/a/b", "local", "/a/b"),
    ],
)
def test_hadoop_uri_schemes_map_to_pyarrow_file_systems(uri, kind, path, monkeypatch):
    monkeypatch.setenv("AWS_EC2_METADATA_DISABLED", "true")
    file_system, resolved_path = FileSystem.from_uri(arrow_uri(uri))
    assert (file_system.type_name, resolved_path) == (kind, path)


def test_reads_and_writes_use_mapped_scheme(tmp_path, monkeypatch):
    def fake_from_uri(uri: str):
        assert uri.startswith("s3://bucket")
        return LocalFileSystem(), uri.replace("s3://bucket", str(tmp_path))

    monkeypatch.setattr(
        task_files, "FileSystem", SimpleNamespace(from_uri=fake_from_uri)
    )
    with whole_file("s3a://bucket", "shard") as file:
        file.write(b"content")
    with open_file("s3a://bucket/shard") as file:
        assert file.read() == b"content"
