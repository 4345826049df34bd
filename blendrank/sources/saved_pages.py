"""Read and write page captures as HTML files, in the directory layout produced by a browser script.

    <root>/source=lines/date=2025-08-29/page_key=Pass_TDs,page_no=1,capture_id=17.html

Metadata values in the path are percent-encoded. Every file must be listed before it is read, so this layout suits
transferring a few days of pages; use a Parquet table for archiving.
"""

import datetime as dt
import uuid
from collections.abc import Collection, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, url_decode

from blendrank.schemas import PAGE_CAPTURES
from blendrank.sources import files

_PATH_COLUMNS = ("capture_id", "source", "page_key", "page_no", "date")


def write_saved_pages(captures_df: DataFrame, root: str) -> None:
    """Write each capture with non-empty HTML to its own UTF-8 file, from the executors.

    Files are written to a temporary name and renamed when complete. Duplicate captures and task retries write the
    same bytes to the same path, so no shuffle is needed to deduplicate them.
    """
    root_uri = files.get_qualified_uri(captures_df.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        temp_name = f"_{uuid.uuid4().hex}"
        created_folders = set()
        for batch in batches:
            for page in batch.to_pylist():
                path_parts = {
                    name: f"{name}={quote(str(page[name]), safe='')}"
                    for name in _PATH_COLUMNS
                }
                folder = f"{base_path}/{path_parts['source']}/{path_parts['date']}"
                if folder not in created_folders:
                    fs.create_dir(folder)
                    created_folders.add(folder)
                with fs.open_output_stream(f"{folder}/{temp_name}") as file:
                    file.write(page["html"].encode())
                name = f"{path_parts['page_key']},{path_parts['page_no']},{path_parts['capture_id']}.html"
                fs.move(f"{folder}/{temp_name}", f"{folder}/{name}")
            yield pa.record_batch({"n_files": [batch.num_rows]})

    pages_df = captures_df.filter(col("html") != "").select(*_PATH_COLUMNS, "html")
    pages_df.mapInArrow(write_files, "n_files BIGINT").write.format("noop").mode(
        "append"
    ).save()


def read_saved_pages(
    spark: SparkSession, root: str, dates: Collection[dt.date] | None = None
) -> DataFrame:
    """Read one row per file, with its five path columns and full HTML. ``dates`` limits which partitions are listed."""
    date_names = (
        None if dates is None else {f"date={date.isoformat()}" for date in dates}
    )
    subdirs = files.children(spark, root, "*/date=*")
    folders = [
        f"{root}/{folder}"
        for folder in subdirs
        if date_names is None or folder.split("/")[1] in date_names
    ]
    if not folders:
        return files.create_empty_df(spark, PAGE_CAPTURES).select(
            *_PATH_COLUMNS, "html"
        )
    pages_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.html", recursiveFileLookup=True)
        .load(folders)
    )
    return pages_df.select(
        *map(_extract_path_column, _PATH_COLUMNS),
        col("content").cast("string").alias("html"),
    )


def _extract_path_column(name: str) -> Column:
    encoded = regexp_extract(
        "_metadata.file_path", rf"\A.*[/,]{name}=([^/,]*?)(?:[/,]|\.html\z)", 1
    )
    # Decode twice: Spark reports the path as a URI, which re-encodes the already percent-encoded value.
    return (
        url_decode(url_decode(encoded)).cast(PAGE_CAPTURES[name].dataType).alias(name)
    )
