"""Tests for reading and exporting CSV. All malformed input is synthetic."""

import csv
from pathlib import Path

import pytest

from sparkmarts.operators.csv_lines import check_headers, damaged_lines, parse_lines
from sparkmarts.plans.export import export_preview, export_table, read_export
from sparkmarts.plans.warehouse import Warehouse
from sparkmarts.queries.dataset import Dataset
from sparkmarts.schemas import EVENTS, INT, LINES, STRING, schema_of
from sparkmarts.sources.inputs import CsvByNameSource, CsvSource
from sparkmarts.sources.tables import Table
from sparkmarts.sources.text_files import read_lines
from tests.support import to_multiset, events, create_df

SCHEMA = schema_of(uid=STRING, code=INT)

# (input line, expected row, reason it is reported as malformed or None)
PARSE_CASES = [
    (" A ,+7", (" A ", 7), None),
    ('"a,b","-1"', ("a,b", -1), None),
    ('"say ""hi"", then",1', ('say "hi", then', 1), None),
    ("#a\\,2", ("#a\\", 2), None),
    ('"",', (None, None), None),
    ("a", ("a", None), "too_few_fields"),
    ("a,1,surplus", ("a", 1), "too_many_fields"),
    ("a,1.0", ("a", None), "bad_integer"),
    ("a, 7", ("a", None), "bad_integer"),
    ("a,2147483648", ("a", None), "bad_integer"),
]
CSV_LINES = ["uid,code", "", " \t", *(line for line, _, _ in PARSE_CASES)]


def create_lines_df(spark, **lines_by_file):
    rows = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return create_df(spark, rows, LINES)


def read_exported_records(export_dir: str, table: Table) -> list[dict]:
    parts = sorted(Path(export_dir, f"{table.name}.csv").rglob("*.csv"), key=str)
    return [
        record
        for part in parts
        for record in csv.DictReader(part.read_text().split("\n"))
    ]


def test_validates_header_names_and_order(spark):
    lines_df = create_lines_df(
        spark, loose=[' "UID" ,Code,more'], swapped=["code,uid"], bare=["a,1", "b,2"]
    )
    columns = "source_file", "status", "missing_columns", "data_lines"
    assert to_multiset(check_headers(lines_df, SCHEMA), *columns) == to_multiset(
        [
            ("loose", "ok", "", 0),
            ("swapped", "wrong_order", "", 0),
            ("bare", "missing_columns", "uid,code", 1),
        ]
    )


def test_parse_lines_matches_csv_source(spark, tmp_path):
    Path(tmp_path, "a.csv").write_text("\n".join(CSV_LINES))
    expected = to_multiset((*row, "a.csv") for _, row, _ in PARSE_CASES)
    assert (
        to_multiset(parse_lines(create_lines_df(spark, **{"a.csv": CSV_LINES}), SCHEMA))
        == expected
    )
    assert (
        to_multiset(CsvSource(f"{tmp_path}/a.csv").read(spark, SCHEMA).rows) == expected
    )


def test_reports_malformed_lines_with_reason(spark):
    malformed_df = damaged_lines(create_lines_df(spark, file=CSV_LINES), SCHEMA)
    assert to_multiset(malformed_df, "line_text", "reason") == to_multiset(
        (line, reason) for line, _, reason in PARSE_CASES if reason
    )


def test_parses_very_wide_line_without_failing(spark):
    lines_df = create_lines_df(spark, file=["uid,code", "a,1" + ",x" * 30_000])
    assert to_multiset(parse_lines(lines_df, SCHEMA)) == to_multiset([("a", 1, "file")])


def test_directory_read_skips_files_with_invalid_headers(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 200)
    valid_rows = [(f"u{number}", number) for number in range(100)]
    text = "\ufeffuid,code\r\n" + "".join(
        f"{uid},{code}\r\n" for uid, code in valid_rows
    )
    Path(tmp_path, "día 1+2.csv").write_bytes(text.encode())
    Path(tmp_path, "swapped.csv").write_text("code,uid\n1,a\nuid,code\n")
    df, rejected_df = CsvSource(str(tmp_path)).read(spark, SCHEMA)
    assert to_multiset(df) == to_multiset((*row, "día 1+2.csv") for row in valid_rows)
    assert to_multiset(rejected_df, "source_file", "status") == to_multiset(
        [("swapped.csv", "wrong_order")]
    )


def test_single_file_read_checks_only_first_line_for_header(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 100)
    Path(tmp_path, "a b.csv").write_text("uid,code\n" + "a,1\n" * 100)
    Path(tmp_path, "late.csv").write_text("a,1\n" + "uid,code\n" * 100)
    df, _ = CsvSource(f"{tmp_path}/a b.csv").read(spark, SCHEMA)
    assert to_multiset(df) == {("a", 1, "a b.csv"): 100}
    with pytest.raises(ValueError, match="No usable header"):
        CsvSource(f"{tmp_path}/late.csv").read(spark, SCHEMA)


def test_line_numbers_are_sequential_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 100)
    Path(tmp_path, "long.csv").write_text(
        "\n".join(f"line {line_no}" for line_no in range(1, 101))
    )
    lines_df = read_lines(spark, str(tmp_path))
    assert to_multiset(lines_df) == to_multiset(
        ("long.csv", line_no, f"line {line_no}") for line_no in range(1, 101)
    )


def test_export_round_trips_special_characters(spark, folder):
    escape_cases = ['"', '""', 'a"b', "\\", '\\"']
    texts = [*escape_cases, " a ", "a,b", "#a", "\t", "é😀", "a\nb", "a\r\nb", "NULL"]
    table = Table(spark, f"{folder}/events", EVENTS)
    table.overwrite(events(spark, *zip(texts, texts), ("", None)))
    assert export_table(table, folder)
    assert to_multiset(read_export(table, folder)) == to_multiset(
        [*zip(texts, texts), (None, None)]
    )


def test_export_is_sorted_by_date_across_files(spark, configure, odd_data, folder):
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    table = Warehouse(spark, folder).silver["impressions_clean"]
    table.overwrite(Dataset(spark, odd_data).reports(), rebalance=False)
    export_table(table, folder)
    dates = [record["reg_date"] for record in read_exported_records(folder, table)]
    assert dates == sorted(dates) and dates[0] == "" and dates[-1] == "9999-12-31"
    assert len(dates) == table.read().count()
    assert len(list(Path(folder).glob("*.csv/part=2021-08-08/*.csv"))) > 1


def test_exports_integer_partitions_in_numeric_order(spark, folder):
    table = Table(spark, f"{folder}/codes", SCHEMA, "code")
    table.overwrite(create_df(spark, [("a", 10), ("b", 9), ("c", None)], SCHEMA))
    export_table(table, folder)
    assert [record["code"] for record in read_exported_records(folder, table)] == [
        "",
        "9",
        "10",
    ]


def test_glob_selects_matching_files_and_raises_if_none_match(spark, tmp_path):
    for name in ("mon/a.csv", "tue/a.csv", "tue/a.txt"):
        Path(tmp_path, name).parent.mkdir(exist_ok=True)
        Path(tmp_path, name).write_text("uid,code\na,1\n")
    source = CsvSource(f"{tmp_path}/*/*.csv")
    source.check(spark, SCHEMA)
    df, _ = source.read(spark, SCHEMA)
    assert to_multiset(df) == to_multiset(
        [("a", 1, "mon/a.csv"), ("a", 1, "tue/a.csv")]
    )
    with pytest.raises(FileNotFoundError, match=r"\*\.tsv"):
        CsvSource(f"{tmp_path}/*/*.tsv").check(spark, SCHEMA)


def test_read_by_name_includes_files_with_invalid_headers(spark, tmp_path):
    file_contents = {
        "sound": "uid,code\na,1\nuid,code\n \n",
        "swapped": 'note,"Code", UID ,uid\nx,2,"b,c",y\nx, 7\n',
        "short": "uid\nd,4\n",
        "bare": "e,5\nf,x\n",
    }
    for name, text in file_contents.items():
        Path(tmp_path, name).write_text(text)
    df, invalid_headers_df = CsvByNameSource(f"{tmp_path}/*").read(spark, SCHEMA)
    header_mapped_rows = [
        ("a", 1),
        ("uid", None),
        ("b,c", 2),
        (None, None),
        ("d", None),
    ]
    assert to_multiset(df, "uid", "code") == to_multiset(
        [*header_mapped_rows, ("e", 5), ("f", None)]
    )
    assert to_multiset(invalid_headers_df, "source_file", "status") == to_multiset(
        [
            ("swapped", "wrong_order"),
            ("short", "missing_columns"),
            ("bare", "no_header"),
        ]
    )


def test_preview_exports_first_rows_and_overwrites_previous_export(spark, folder):
    table = Table(spark, f"{folder}/codes", SCHEMA)
    table.overwrite(
        create_df(spark, [("a", 10), ("b", 9), ("c", None), ("d", 11)], SCHEMA)
    )
    export_table(table, folder)
    export_preview(table, folder, ["code"], limit=3)
    assert [record["uid"] for record in read_exported_records(folder, table)] == [
        "c",
        "b",
        "a",
    ]


def test_export_skips_missing_table_with_warning(spark, folder, caplog):
    assert not export_table(Table(spark, f"{folder}/absent", SCHEMA), folder)
    assert "no such table" in caplog.text
    assert not Path(folder).exists()
