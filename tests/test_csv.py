"""Test the strict and per-file CSV readers against Python's CSV parser.

All files generated here, including the deliberately malformed ones, are synthetic.
"""

import csv
import gzip
import io
import random
from collections import Counter

import pytest

from tests import made_up
from tests.compare import run_duckdb_query, collect_row_counts
from tillhouse.audits.source import csv_file_audit
from tillhouse.model.records import RAW_SCHEMA, RECORD_COLUMNS
from tillhouse.plans.staging import (
    STAGING,
    import_files,
    stage_export,
    stage_large_file,
)
from tillhouse.settings import MissingSetting
from tillhouse.sources import csv_chunks
from tillhouse.sources.csv_export import BadExport, read_export, write_export
from tillhouse.sources.csv_files import WHOLE_FILE_BYTES, CsvFiles
from tillhouse.sources.inputs import read_flat_sales
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore

HEADER = ",".join(RECORD_COLUMNS)
VALID_ROW = ",".join(["x"] * 50)
TEXT_FRAGMENTS = [*'ab,"\n\r\\ \t#é🐾\ufeff\0', '""', "\r\n"]


def generate_field_value(rng):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 3, 8])))


def generate_csv_text(rng):
    def format_field(value):
        skip_quoting = not set(value) & set(',"\r\n') and rng.random() < 0.8
        return value if skip_quoting else '"' + value.replace('"', '""') + '"'

    header = (
        rng.sample(RECORD_COLUMNS, 50) if rng.random() < 0.5 else list(RECORD_COLUMNS)
    )
    widths = rng.choices([50, 49, 51], [30, 1, 1], k=rng.randrange(12))
    rows = [
        header,
        *([generate_field_value(rng) for _ in range(width)] for width in widths),
    ]
    lines = [
        ",".join(map(format_field, row)) + rng.choice(["\n", "\r\n", "\n\r\n\n"])
        for row in rows
    ]
    return rng.choice(["", "\n"]) + "".join(lines).rstrip(rng.choice(["", "\r\n"]))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return {f"till ({index}).csv": generate_csv_text(rng) for index in range(40)} | {
        "empty.csv": "",
        "blank.csv": "\n\r\n",
        "header only.csv": HEADER,
        "50%+ é.csv": f"{HEADER}\n{VALID_ROW}\n{VALID_ROW}\n",
        "marked header.csv": f"\ufeff{HEADER}\n{VALID_ROW}\n",
        "marked value.csv": f"{HEADER}\n\ufeff{VALID_ROW}\n",
        "renamed.csv": f"{HEADER.replace('id', 'ID', 1)}\n{VALID_ROW}\n",
        "short header.csv": f"{HEADER.removeprefix('id,')}\n{VALID_ROW}\n",
        "long header.csv": f"{HEADER},id\n{VALID_ROW}\n",
        "spaces.csv": f"{HEADER}\n{VALID_ROW}\n \n{VALID_ROW}",
        "cut early.csv": f'{HEADER}\n{VALID_ROW}\nx,"open\n{VALID_ROW}',
        "cut in last field.csv": f'{HEADER}\n{VALID_ROW[:-1]}"open, ""still""\nopen',
        "cut after a line break.csv": f'{HEADER}\n{VALID_ROW[:-1]}"open\n',
        "marked and cut.csv": f'\ufeff{HEADER}\n{VALID_ROW[:-1]}"open\nstill',
        "cut in a line end.csv": f"{HEADER}\r\n{VALID_ROW}\r\n\r",
        "stray quote.csv": f'{HEADER}\n12" bowl{VALID_ROW[1:]}\n"a\nb"{VALID_ROW[1:]}\n{VALID_ROW}"\n',
        "upper case.csv": f"{HEADER.upper()}\n{VALID_ROW}\n",
        "quoted records.csv": f'{HEADER}\n"{HEADER}\n{VALID_ROW}\n\n{VALID_ROW}\n"{VALID_ROW[1:]}\n',
        "many records.csv": HEADER + f'\r\n"two\r\nlines"{VALID_ROW[1:]}' * 200,
        "long value.csv": f'{HEADER}\n{VALID_ROW[:-1]}"'
        + 'line, ""quoted""\n' * 5000
        + '"\n',
    }


@pytest.fixture
def folder(tmp_path, texts):
    (tmp_path / "in").mkdir()
    for name, text in texts.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    return str(tmp_path / "in")


def reference_read_csv(texts):
    """Return the expected validation result for each file and the records from valid files."""
    validation_results, records = Counter(), Counter()
    for name, text in texts.items():
        lines = io.StringIO(text.removeprefix("\ufeff"), newline="")
        header, *rows = [row for row in csv.reader(lines) if row] or [[]]
        malformed_positions = [
            position for position, row in enumerate(rows, 1) if len(row) != 50
        ]
        if sorted(header) != sorted(RECORD_COLUMNS):
            validation_results[name, "bad_header", None, None, None] += 1
        elif malformed_positions:
            validation_results[
                name,
                "malformed",
                len(rows),
                len(malformed_positions),
                malformed_positions[0],
            ] += 1
        else:
            validation_results[name, "ok", len(rows), 0, None] += 1
            column_indices = [header.index(column) for column in RECORD_COLUMNS]
            records.update(
                (name, *(row[index] or None for index in column_indices))
                for row in rows
            )
    return validation_results, records


def test_audit_matches_reference_on_sample_files(spark, sample_dir):
    expected_results, _ = reference_read_csv(
        dict(run_duckdb_query(sample_dir, "FROM sale_files")[1])
    )
    assert collect_row_counts(csv_file_audit(spark, sample_dir)) == expected_results


def test_audit_matches_reference_on_edge_case_files(spark, tmp_path, texts):
    rows = [{"file_name": name, "content": text} for name, text in texts.items()]
    expected_results, _ = reference_read_csv(texts)
    assert {result[1] for result in expected_results} == {
        "ok",
        "malformed",
        "bad_header",
    }
    assert (
        collect_row_counts(
            csv_file_audit(spark, made_up.write_data_dir(tmp_path, sale_files=rows))
        )
        == expected_results
    )


def test_import_loads_valid_files_and_reports_rejected_files(
    spark, tmp_path, folder, texts
):
    expected_results, expected_records = reference_read_csv(texts)
    import_files(spark, folder, str(tmp_path / "out"))
    rerun_result = import_files(spark, folder, str(tmp_path / "out"))
    assert collect_row_counts(rerun_result.records) == expected_records
    assert collect_row_counts(rerun_result.refused) == Counter(
        result for result in expected_results if result[1] != "ok"
    )


@pytest.mark.parametrize(
    ("max_bytes", "block_bytes"), [(0, 97), (0, 2**20), (900, 1500)]
)
def test_validation_results_and_records_are_independent_of_file_splits(
    spark, configure, folder, texts, max_bytes, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    configure({"spark.sql.files.maxPartitionNum": 8})
    read_result = CsvFiles(spark, folder).read(max_bytes)
    expected_results, expected_records = reference_read_csv(
        {name: text for name, text in texts.items() if text}
    )
    assert collect_row_counts(read_result.verdicts) == expected_results
    assert collect_row_counts(read_result.records) == expected_records


@pytest.fixture
def steps(monkeypatch):
    """Capture the rows and file paths of each intermediate table in a chunked read."""
    captured_tables = []

    def materialize_and_capture(df):
        materialized_df = materialize(df)
        captured_tables.append(
            materialized_df.select("*", "_metadata.file_path").collect()
        )
        return materialized_df

    monkeypatch.setattr(csv_chunks, "materialize", materialize_and_capture)
    return captured_tables


def test_large_file_is_split_across_tasks(spark, configure, tmp_path, steps):
    configure({"spark.sql.files.maxPartitionBytes": 10_000})
    (tmp_path / "all.csv").write_text(HEADER + f'\n{VALID_ROW[:-1]}"two\nlines"' * 1000)
    staged_df = stage_large_file(
        spark, str(tmp_path / "all.csv"), str(tmp_path / "out")
    )
    assert collect_row_counts(staged_df) == {(*["x"] * 49, "two\nlines"): 1000}
    assert len({row.file_path for row in steps[0]}) > 10
    assert max(len(row.text) for row in steps[0]) < 10_200


def test_unclosed_quote_is_rejected_without_buffering_rest_of_file(
    spark, configure, tmp_path, steps
):
    configure({"spark.sql.files.maxPartitionBytes": 10_000})
    (tmp_path / "all.csv").write_text(
        f'{HEADER}\n{VALID_ROW}\nx,"open' + f"\n{VALID_ROW}" * 2000
    )
    with pytest.raises(
        BadExport, match="'records': 2, 'bad_records': 1, 'first_bad_record': 2"
    ):
        stage_large_file(spark, str(tmp_path / "all.csv"), str(tmp_path / "out"))
    assert max(len(str(row)) for rows in steps for row in rows) < 12_000


@pytest.mark.parametrize("max_bytes", [WHOLE_FILE_BYTES, 0])
@pytest.mark.parametrize("copies", [(1, 9), (9, 1)], ids=["LF larger", "CRLF larger"])
def test_line_endings_are_handled_per_file(spark, tmp_path, copies, max_bytes):
    for line_end, count in zip(("\r\n", "\n"), copies, strict=True):
        lines = [HEADER, *[f'"a\r\nb"{VALID_ROW[1:]}'] * count, ""]
        (tmp_path / f"{count}.csv").write_bytes(line_end.join(lines).encode())
    assert collect_row_counts(read_export(spark, str(tmp_path), max_bytes)) == {
        ("a\r\nb", *["x"] * 49): 10
    }


def test_import_rejects_csv_files_with_hidden_names(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("1.csv", "_2.csv", ".3.csv", "_SUCCESS"):
        (tmp_path / "in" / name).write_text(f"{HEADER}\n{VALID_ROW}\n")
    import_result = import_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_row_counts(import_result.records.select("file_name")) == {
        ("1.csv",): 1
    }
    rejected_files = collect_row_counts(
        import_result.refused.select("file_name", "status")
    )
    assert rejected_files == {
        ("_2.csv", "hidden_name"): 1,
        (".3.csv", "hidden_name"): 1,
    }


@pytest.mark.parametrize("max_bytes", [2**30, 0])
def test_export_round_trip_only_converts_empty_strings_to_null(
    spark, tmp_path, max_bytes
):
    rng = random.Random(5)
    rows = [
        [rng.choice([None, *[generate_field_value(rng)] * 9]) for _ in range(50)]
        for _ in range(300)
    ]
    write_export(spark.createDataFrame(rows, RAW_SCHEMA), str(tmp_path / "csv"))
    expected = Counter(tuple(value or None for value in row) for row in rows)
    assert (
        collect_row_counts(read_export(spark, str(tmp_path / "csv"), max_bytes))
        == expected
    )


@pytest.mark.parametrize("max_bytes", [2**30, 0])
@pytest.mark.parametrize("start", ["", "\ufeff"], ids=["plain", "byte order mark"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_quoted_line_breaks_are_preserved(spark, tmp_path, line_end, start, max_bytes):
    values = ["a\r\nb", "c\nd", "e\rf", *["x"] * 46, "last\r"]
    record = ",".join(f'"{value}"' for value in values)
    (tmp_path / "a.csv").write_bytes(
        line_end.join([start + HEADER, record, "", VALID_ROW]).encode()
    )
    expected = Counter([tuple(values), ("x",) * 50])
    assert collect_row_counts(read_export(spark, str(tmp_path), max_bytes)) == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_gzip_and_uncompressed_files_yield_same_records(spark, tmp_path, line_end):
    source = tmp_path / "in"
    content = f'{HEADER}{line_end}"a\r\nb"{VALID_ROW[1:]}{line_end}'.encode()
    source.mkdir()
    (source / "a.csv").write_bytes(content)
    (source / "b.csv.gz").write_bytes(gzip.compress(content))
    expected = {("a\r\nb", *["x"] * 49): 2}
    assert collect_row_counts(read_export(spark, str(source))) == expected
    import_result = import_files(spark, str(source), str(tmp_path / "out"))
    assert collect_row_counts(import_result.records.drop("file_name")) == expected


def test_staging_is_idempotent(spark, tmp_path, data_dir):
    write_export(read_flat_sales(spark, data_dir).repartition(3), str(tmp_path / "csv"))
    stage_export(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    staged_df = stage_export(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    assert staged_df.columns == list(RECORD_COLUMNS)
    assert collect_row_counts(staged_df) == Counter(
        run_duckdb_query(data_dir, "SELECT nullif(COLUMNS(*), '') FROM flat_sales")[1]
    )


@pytest.mark.parametrize("max_bytes", [2**30, 0])
def test_export_columns_are_resolved_by_name(spark, tmp_path, max_bytes):
    reversed_header = ",".join(reversed(RECORD_COLUMNS))
    (tmp_path / "a.csv").write_text(f"{reversed_header}\n{reversed_header.upper()}\n")
    (row,) = read_export(spark, str(tmp_path), max_bytes).collect()
    assert list(row) == HEADER.upper().split(",")


@pytest.mark.parametrize("max_bytes", [2**30, 0])
@pytest.mark.parametrize(
    "text",
    [
        f"{HEADER}\n{VALID_ROW}\nx,x\n",
        f"{HEADER}\n{VALID_ROW},x\n",
        f"{HEADER}_code\n{VALID_ROW}\n",
    ],
    ids=["too few fields", "too many fields", "unknown column"],
)
def test_invalid_export_raises_on_read(spark, tmp_path, text, max_bytes):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(BadExport):
        read_export(spark, str(tmp_path), max_bytes).collect()


def test_staging_resolves_columns_from_each_file_header(spark, tmp_path):
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    source.mkdir()
    for name, columns in {"a": RECORD_COLUMNS, "b": RECORD_COLUMNS[::-1]}.items():
        (source / f"{name}.csv").write_text(
            f"{','.join(columns)}\n{','.join(columns).upper()}\n"
        )
    assert collect_row_counts(stage_export(spark, str(source), target)) == {
        tuple(HEADER.upper().split(",")): 2
    }

    (source / "c.csv").write_text("id\n1\n")
    with pytest.raises(BadExport, match="c.csv"):
        stage_export(spark, str(source), target)


def test_failed_staging_preserves_existing_table(spark, tmp_path):
    source = tmp_path / "a.csv"
    target = str(tmp_path / "out")
    source.write_text(f"{HEADER}\n{VALID_ROW}\n")
    stage_export(spark, str(source), target)
    source.write_text(f"{HEADER}\n{VALID_ROW}\n{VALID_ROW}\nx\n")
    with pytest.raises(BadExport, match="a.csv"):
        stage_export(spark, str(source), target)
    assert TableStore(spark, target).current().read(STAGING).count() == 1


@pytest.mark.parametrize("job", [stage_export, import_files])
def test_error_lists_missing_settings(spark, job):
    with pytest.raises(MissingSetting, match="source, target"):
        job(spark, None, " ")
