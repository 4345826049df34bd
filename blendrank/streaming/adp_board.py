"""Update the ranked ADP board as ADP rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blendrank.football import PLAYER_KEY
from blendrank.operators.views import latest_snapshot
from blendrank.plans.adp import RANKS, cast_adp, with_adp_ranks
from blendrank.schemas import DATE, DOUBLE, LONG, TEXT, schema
from blendrank.sources.scratch import materialize
from blendrank.sources.versioned import VersionedTable
from blendrank.streaming.runner import start_job

LIVE_BOARD = schema(
    row_id=LONG,
    **dict.fromkeys(PLAYER_KEY, TEXT),
    adp=DOUBLE,
    date=DATE,
    **dict.fromkeys(RANKS, DOUBLE),
)


def get_live_board_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/live_adp_board", LIVE_BOARD)


def start_adp_board(
    adp_raw: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that republishes the board after each micro-batch.

    The published board is the job's only state. Rows with the same date are merged in, and a later date replaces it.
    """
    board_table = get_live_board_table(adp_raw.sparkSession, output)

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        latest_df = latest_snapshot(
            board_table.read().drop(*RANKS).unionByName(batch_df)
        ).distinct()
        board_table.publish(with_adp_ranks(materialize(latest_df)))

    typed_df = cast_adp(adp_raw).drop("page_no", "row_no")
    return start_job(typed_df, handle_batch, output, "adp_board", interval)
