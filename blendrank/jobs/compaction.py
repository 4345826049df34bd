"""Compact the small files left by late-arriving data and small batches, to keep history table reads fast."""

import datetime as dt
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, pmod
from pyspark.sql.types import StructType

from blendrank.sources import files
from blendrank.sources.history import Dates, History, parse_origin
from blendrank.sources.warehouse import FROM_PAGES

TARGET_FILE_BYTES = 128 << 20


def find_fragmented_dates(
    history: History, among: Dates | None = None, max_pieces: int = 1
) -> list[dt.date]:
    """Return the dates whose snapshots span more than ``max_pieces`` directories. No data is read."""
    return [
        date for date, paths in history.pieces(among).items() if len(paths) > max_pieces
    ]


def compact(
    history: History,
    target_file_bytes: int = TARGET_FILE_BYTES,
    among: Dates | None = None,
    max_pieces: int = 1,
    spare_previous: bool = False,
) -> list[dt.date]:
    """Rewrite fragmented snapshots into as few files as the target size allows, and return their dates.

    Dates are selected by :func:`find_fragmented_dates`. Rows are unchanged, and optional columns that ``history`` does
    not declare are preserved. Each date is replaced atomically, so the job can be interrupted and restarted at any
    time. Compacted dates still accept appends.

    Superseded directories are deleted if this ``history`` instance wrote them. With ``spare_previous``, deletion is
    deferred until the next compaction to protect active readers. Directories from earlier runs must be deleted manually.
    """
    snapshots_by_origin = defaultdict(dict)
    for date, paths in history.pieces(
        find_fragmented_dates(history, among, max_pieces)
    ).items():
        is_from_pages = any(parse_origin(path).startswith(FROM_PAGES) for path in paths)
        snapshots_by_origin[FROM_PAGES if is_from_pages else "rows"][date] = paths
    for origin, snapshots in snapshots_by_origin.items():
        extended_table = _with_optional_columns(history, snapshots)
        extended_table.replace(
            _repartition_by_file_size(extended_table, snapshots, target_file_bytes),
            origin=origin,
            arranged=True,
        )
        history.remove_own_superseded(snapshots, spare_previous)
    return sorted(
        date for snapshots in snapshots_by_origin.values() for date in snapshots
    )


def _with_optional_columns(
    history: History, snapshots: dict[dt.date, list[str]]
) -> History:
    all_paths = [path for paths in snapshots.values() for path in paths]
    merged_schema = (
        history.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        .parquet(*all_paths)
        .schema
    )
    optional_fields = [
        field for field in merged_schema if field.name not in history.schema.names
    ]
    return (
        History(
            history.spark, history.path, StructType([*history.schema, *optional_fields])
        )
        if optional_fields
        else history
    )


def _repartition_by_file_size(
    history: History, snapshots: dict[dt.date, list[str]], target_file_bytes: int
) -> DataFrame:
    """Repartition to one partition per output file. Hashing a row ID distributes even exact duplicates evenly."""
    sizes = [
        sum(files.get_folder_size(history.spark, path) for path in paths)
        for paths in snapshots.values()
    ]
    n_files = [max(1, -(-size // target_file_bytes)) for size in sizes]
    partition_ranges = zip(snapshots, accumulate(n_files, initial=0), n_files)
    partition_range = expr(
        "map("
        + ", ".join(
            f"DATE '{date}', array({offset}, {n})"
            for date, offset, n in partition_ranges
        )
        + ")[`date`]"
    )
    df = history.read(snapshots).withColumn("_place", monotonically_increasing_id())
    return df.repartitionById(
        sum(n_files), partition_range[0] + pmod(F.hash("_place"), partition_range[1])
    )
