"""Tests for CSV ingestion, casting and the line format. All records, including malformed ones, are synthetic."""

import math
from pathlib import Path

import pytest

from pricewright import LAPTOP, InvalidInput, RecordSchema
from pricewright.jobs import load_history
from pricewright.operators.casting import cast_records, find_rejected_values
from pricewright.operators.csv_lines import audit_csv_lines, csv_records
from pricewright.operators.lines import classify_lines, encode_lines, parse_lines
from pricewright.plans.ingestion import scan_csv_strings
from pricewright.sources.tables import read_table
from pricewright.sources.text_files import read_csv_files, write_line_files
from pricewright.support.frames import create_small_dataframe
from tests.fixtures import FLAT_SCHEMA
from tests.helpers import assert_same_rows, to_tuples, run_sql


def make_csv_lines_df(spark, *files):
    rows = [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]
    return create_small_dataframe(
        spark, reversed(rows), "file_id long, line_no long, line_text string"
    )


def make_text_records_df(spark, *records):
    return create_small_dataframe(spark, records, FLAT_SCHEMA.as_text)


def lines(spark, *values):
    return create_small_dataframe(
        spark, [(value,) for value in values], "line_text string"
    )


def test_csv_fields_map_by_position_regardless_of_header(spark):
    csv_lines = [
        "",
        " \t",
        "rent,area,rooms,town",
        "A,1,2,3",
        "B,4",
        "C,5,6,7,8",
        '"D, E","", NA ,9"',
        "",
        "town,rooms",
    ]
    assert_same_rows(
        csv_records(
            make_csv_lines_df(spark, csv_lines, ["only a header"], [" "]), FLAT_SCHEMA
        ),
        [
            ("A", "1", "2", "3"),
            ("B", "4", None, None),
            ("C", "5", "6", "7"),
            ("D, E", None, " NA ", '9"'),
            ("town", "rooms", None, None),
        ],
    )


def test_csv_records_supports_custom_separator(spark):
    assert to_tuples(
        csv_records(
            make_csv_lines_df(spark, ["h", '"A|B"|1,5||3']), FLAT_SCHEMA, sep="|"
        )
    ) == [("A|B", "1,5", None, "3")]


def test_csv_files_and_line_table_yield_same_records(spark, tables, tmp_path):
    sql = "SELECT file_id, string_agg(line_text, chr(10) ORDER BY line_no) FROM history_csv GROUP BY file_id"
    (tmp_path / "history").mkdir()
    for file_id, content in to_tuples(run_sql(tables, sql)):
        (tmp_path / "history" / f"{file_id}.csv").write_text(
            content + "\n", encoding="utf-8"
        )
    assert_same_rows(
        read_csv_files(spark, str(tmp_path / "history"), LAPTOP),
        scan_csv_strings(spark, tables),
    )


def test_csv_scan_ignores_sibling_directory(spark, awkward_tables, tmp_path):
    (tmp_path / "history").mkdir()
    (tmp_path / "history_csv.parquet").symlink_to(
        f"{awkward_tables}/history_csv.parquet"
    )
    assert_same_rows(
        scan_csv_strings(spark, str(tmp_path)), scan_csv_strings(spark, awkward_tables)
    )


def test_audit_excludes_header_from_record_count(spark):
    files = (
        ["\ufeffTown, rooms ,AREA,rent", "A,1", '"B,C",1,2,3', "D,1,2,3,", ""],
        ["town"],
        [""],
    )
    assert_same_rows(
        audit_csv_lines(make_csv_lines_df(spark, *files), FLAT_SCHEMA),
        [(0, True, 3, 1, 1, 1), (1, False, 0, 0, 0, 0), (2, False, 0, 1, 0, 0)],
    )


def test_missing_path_or_columns_raise_invalid_input(spark, tmp_path):
    with pytest.raises(InvalidInput, match="cannot read"):
        read_csv_files(spark, str(tmp_path / "absent"), FLAT_SCHEMA)
    with pytest.raises(InvalidInput, match="lacks the columns"):
        csv_records(lines(spark, "A,1,2,3"), FLAT_SCHEMA)


def test_load_history_is_idempotent(spark, tmp_path):
    raw_df = make_text_records_df(
        spark, ("A", "2.9", "junk", "1e3"), ("A", "2.9", "junk", "1e3"), (None,) * 4
    )
    for _ in range(2):
        load_history(raw_df, FLAT_SCHEMA, str(tmp_path))
        assert_same_rows(
            read_table(spark, str(tmp_path)),
            [("A", 2, None, 1000.0)] * 2 + [(None,) * 4],
        )


def test_strict_load_fails_on_invalid_value_without_writing(spark, tmp_path):
    valid_df = make_text_records_df(spark, ("A", " 2 ", "nan", None))
    invalid_df = make_text_records_df(spark, ("A", "2.5", "", "3"))
    assert_same_rows(
        cast_records(valid_df, FLAT_SCHEMA, strict=True), [("A", 2, math.nan, None)]
    )
    assert_same_rows(
        find_rejected_values(invalid_df, FLAT_SCHEMA, "town"),
        [("A", "rooms", "2.5", 2), ("A", "area", "", None)],
    )
    with pytest.raises(InvalidInput, match="is not a valid"):
        load_history(invalid_df, FLAT_SCHEMA, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


@pytest.mark.usefixtures("any_ansi_mode")
def test_classify_lines_keeps_malformed_lines_without_raising(spark):
    expected = [
        ("A,2,50.5,900", 2, 50.5, 900.0, "ok"),
        ("A,nan, NaN ,", None, math.nan, None, "ok"),
        ("A,3.0,junk,1e3", 3, None, 1000.0, "unreadable"),
        ("A,3", 3, None, None, "short"),
        ('"A, B",2,50.5,900', None, 2.0, 50.5, "long"),
        ("A,2,50,900,", 2, 50.0, 900.0, "long"),
        (" \t", None, None, None, "blank"),
        ("", None, None, None, "blank"),
    ]
    classified_df = classify_lines(
        lines(spark, *[row[0] for row in expected]), FLAT_SCHEMA
    )
    assert_same_rows(
        classified_df.select("line_text", *FLAT_SCHEMA.numbers, "status"), expected
    )


def test_typed_records_round_trip_through_line_files(spark, tmp_path):
    records = [("Züri ", 3, 0.1 + 0.2, 1e-7), ("", None, math.inf, -0.5)]
    output_dir = str(tmp_path / "lines")
    write_line_files(
        encode_lines(
            create_small_dataframe(spark, records, FLAT_SCHEMA.fields), FLAT_SCHEMA
        ),
        output_dir,
    )

    written_lines = [
        line
        for file in Path(output_dir).glob("part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert ",nan,Infinity,-0.5" in written_lines
    assert_same_rows(
        parse_lines(lines(spark, *written_lines), FLAT_SCHEMA).select(
            *FLAT_SCHEMA.names
        ),
        records,
    )


@pytest.mark.parametrize(
    ("features", "label"), [((), "rent"), (("town",), "rent"), (("area",), "absent")]
)
def test_schema_requires_numeric_features_and_label(features, label):
    with pytest.raises(InvalidInput):
        RecordSchema(FLAT_SCHEMA.fields, features, label)
