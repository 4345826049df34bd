"""Extract records from a table of web pages using caller-supplied selectors.

Python only extracts the field text, once per page and directly after the scan. Validation, alignment and exploding
run in Spark, and no HTML is carried downstream.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, lit, when
from pyspark.sql.types import ArrayType

from blendrank.functions import markup
from blendrank.functions.markup import Layout, PageParser
from blendrank.functions.quoting import literal, quoted, quote_columns
from blendrank.operators.partitions import spread
from blendrank.schemas import TEXT, extend_schema
from blendrank.sources.quarantine import Quarantine, filter_valid_rows
from blendrank.sources.scratch import materialize

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

# Spark sends Python 10,000 rows per batch. Slicing the pages caps a batch at about 5 MB regardless of page size.
_SLICE_BYTES = 512


def extract_cards(
    pages: DataFrame, layout: Layout, quarantine: Quarantine | None = None
) -> DataFrame:
    """Return one row per card with the page's columns except ``html``, followed by ``card_no`` and the fields.

    Missing fields are null. If ``quarantine`` is given, incomplete cards are quarantined instead, leaving gaps in
    ``card_no``.
    """
    if layout.card is None:
        raise ValueError("the layout has no card selector")
    parsed_pages = find_fields(pages, layout)
    fields = list(layout.fields)
    if quarantine is None:
        return explode_fields(parsed_pages, fields, "card_no")
    return filter_valid_rows(
        explode_fields(materialize(parsed_pages), fields, "card_no"),
        "card",
        missing_field(fields),
        quarantine,
    )


def extract_rows(
    pages: DataFrame, layout: Layout, rows_per_page: int, quarantine: Quarantine
) -> DataFrame:
    """Extract ``rows_per_page`` rows from each distinct list page; see :func:`align_fields`."""
    parsed_pages = materialize(find_fields(pages, layout).distinct())
    return align_fields(parsed_pages, list(layout.fields), rows_per_page, quarantine)


def find_fields(pages: DataFrame, layout: Layout) -> DataFrame:
    """Replace ``html`` with one array of matched strings per field. Null HTML produces null arrays."""
    return find_fields_by(
        pages.withColumn("_layout", lit("")), "_layout", {"": layout}
    ).drop("_layout")


def find_fields_by(
    pages: DataFrame, layout_col: str, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Like :func:`find_fields`, with each page's layout named in ``layout_col``. Fields outside it are null."""
    fields = list(
        dict.fromkeys(field for layout in layouts.values() for field in layout.fields)
    )
    passthrough_schema = pages.drop("html").schema
    passthrough_cols = passthrough_schema.names

    def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = []
        for batch in batches:
            parsers = {name: PageParser(layout) for name, layout in layouts.items()}
            completed_pages, parsed_pages = batch["page"].drop_null(), []
            layout_names = iter(completed_pages.field(layout_col).to_pylist())
            for html, is_last in zip(
                batch["html"].to_pylist(), batch["page"].is_valid().to_pylist()
            ):
                slices.append(html)
                if is_last:
                    parser = parsers.get(next(layout_names))
                    parsed_pages.append(
                        parser.read(b"".join(slices).decode())
                        if parser and html is not None
                        else {}
                    )
                    slices.clear()
            if parsed_pages:
                arrays = [
                    pa.array(
                        [page.get(field) for page in parsed_pages],
                        pa.list_(pa.string()),
                    )
                    for field in fields
                ]
                yield pa.record_batch(
                    [*completed_pages.flatten(), *arrays],
                    names=[*passthrough_cols, *fields],
                )

    return _slice_html(spread(pages)).mapInArrow(
        parse_pages,
        extend_schema(passthrough_schema, **dict.fromkeys(fields, ArrayType(TEXT))),
    )


def _slice_html(pages: DataFrame) -> DataFrame:
    """Split ``html`` into consecutive rows of byte slices. A page's last row holds its other columns in ``page``."""
    encoded = pages.selectExpr(
        f"struct({quote_columns(pages.drop('html').columns)}) AS page",
        "BINARY(html) AS html",
    )
    offsets = f"sequence(1, greatest(length(html), 1), {_SLICE_BYTES})"
    sliced = encoded.selectExpr(
        "page",
        f"transform({offsets}, start -> substring(html, start, {_SLICE_BYTES})) AS slices",
    )
    exploded = sliced.selectExpr("*", "size(slices) AS n").selectExpr(
        "page", "n", "posexplode_outer(slices) AS (i, html)"
    )
    return exploded.selectExpr("if(i = n - 1, page, NULL) AS page", "html")


def align_fields(
    parsed_pages: DataFrame,
    fields: Sequence[str],
    rows_per_page: int,
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Zip the field arrays into rows, where ``row_no`` i holds the i-th match of each field.

    Matches beyond ``rows_per_page`` are dropped. The whole page is rejected if it has no HTML or too few matches for
    any field.
    """
    short_page_cases = " ".join(
        f"WHEN size({quoted(field)}) < {rows_per_page} "
        f"THEN concat('short page: ', size({quoted(field)}), ' matches of ', {literal(field)})"
        for field in fields
    )
    reason = expr(
        f"CASE WHEN {quoted(fields[0])} IS NULL THEN 'no html' {short_page_cases} END"
    )
    valid_pages = filter_valid_rows(parsed_pages, "page", reason, quarantine)
    return explode_fields(valid_pages, fields, "row_no").filter(
        f"row_no < {rows_per_page}"
    )


def explode_fields(
    parsed_pages: DataFrame, fields: Sequence[str], index_col: str
) -> DataFrame:
    """Explode the field arrays into one row per position, with the 0-based position in ``index_col``."""
    passthrough_cols = [
        quoted(name) for name in parsed_pages.columns if name not in fields
    ]
    zipped = parsed_pages.selectExpr(
        *passthrough_cols,
        f"posexplode(arrays_zip({quote_columns(fields)})) AS ({quoted(index_col)}, _texts)",
    )
    return zipped.selectExpr(*passthrough_cols, quoted(index_col), "_texts.*")


def missing_field(fields: Sequence[str]) -> Column:
    """Return a rejection reason naming a card's first missing field, or null if the card is complete."""
    return coalesce(*(when(isnull(field), f"no {field}") for field in fields))
