"""Test lossless round trips through HTML files, CSV files and a SQL database, using synthetic edge-case strings."""

import datetime as dt
from itertools import product

import pytest

from blendrank import schemas
from blendrank.queries.steps import round_trip_jdbc
from blendrank.sources.roster import JOIN_COLUMNS, read_roster, write_roster_csv
from blendrank.sources.saved_pages import read_saved_pages, write_saved_pages
from tests.builders import (
    adp_row,
    make_capture,
    day,
    make_df,
    make_roster_entry,
    write_tables,
)
from tests.compare import assert_rows_equal


def test_saved_pages_preserve_html_and_metadata(spark, tmp_path):
    keys = [
        "page 1",
        "a/b\\c",
        "50%+1 %41",
        "x,page_no=9",
        "é🔥.html",
        "*?[{:#",
        "_hidden",
        "007",
    ]
    texts = ["one\r\ntwo\rthree\n", "\ufeff<p>é🔥", " ", "\x00"]
    runs = [("adp", 1), (".my: [s]*", 2)]
    valid_captures = [
        make_capture(source, html, on, key, -3)
        for (source, on), key, html in zip(runs * 4, keys, texts * 2)
    ]
    failed_captures = [make_capture("adp", None), make_capture("adp", "")]
    root = str(tmp_path / "date=unrelated" / "saved pages")
    write_saved_pages(
        make_df(
            spark,
            valid_captures + valid_captures + failed_captures,
            schemas.PAGE_CAPTURES,
        ),
        root,
    )

    pages_df = read_saved_pages(spark, root)
    assert_rows_equal(
        pages_df, [[page[name] for name in pages_df.columns] for page in valid_captures]
    )
    assert read_saved_pages(spark, root, [day(2)]).count() == 4
    assert (
        read_saved_pages(spark, root, [day(9)]).schema.simpleString()
        == pages_df.schema.simpleString()
    )


def test_roster_csv_preserves_all_values(spark, tmp_path):
    texts = [None, "null", "\\N", "é🔥", "x" * 20_000]
    texts += [
        "".join(chars) for n in range(4) for chars in product('a ,"\\\n\r#', repeat=n)
    ]
    extra_fields = {
        "birth_date": dt.date(1990, 1, 2),
        "updated_at": dt.datetime(2025, 8, 1, 4),
    }
    roster = [
        make_roster_entry(text, text, text, text, bio=text, **extra_fields)
        for text in texts
    ] + [{}]
    write_roster_csv(make_df(spark, roster, schemas.PLAYERS), str(tmp_path / "csv"))
    expected = [[entry.get(name) for name in JOIN_COLUMNS] for entry in roster]
    assert_rows_equal(read_roster(spark, str(tmp_path / "csv"), "csv"), expected)


def test_read_roster_accepts_reordered_and_extra_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"height,gsis_id,position,team_abbr,display_name\r\n180,007,QB,BUF,Ann\r\n"
    )
    assert_rows_equal(
        read_roster(spark, str(tmp_path), "csv"), [("Ann", "BUF", "QB", "007")]
    )


def test_read_roster_rejects_files_missing_join_column(spark, tmp_path):
    (tmp_path / "bad.csv").write_text(
        "display_name,team_abbr,position,status\nBo,SF,RB,ACT\n"
    )
    with pytest.raises(ValueError, match="lacks gsis_id"):
        read_roster(spark, str(tmp_path), "csv")
    (tmp_path / "a.csv").write_text(
        "display_name,team_abbr,position,gsis_id\nAnn,BUF,QB,1\n"
    )
    with pytest.raises(Exception, match="gsis_id"):
        read_roster(spark, str(tmp_path), "csv").collect()
