"""End-to-end CLI tests, from CSV ingestion to published reports."""

import pytest

from tests.compare import collect_row_counts
from tests.made_up import (
    make_staged_record,
    facts,
    make_raw_record,
    write_data_dir,
    write_table,
)
from tillhouse.cli import main
from tillhouse.sources.database import SETTINGS_PREFIX, create_embedded_database
from tillhouse.sources.store import TableStore


def run(job, **options):
    return main([job, *(f"--{name}={value}" for name, value in options.items())])


def write_csv(path, *records):
    lines = [records[0].keys(), *(row.values() for row in records)]
    path.write_text("".join(",".join(line) + "\n" for line in lines))
    return path


def test_loads_files_and_deliveries_then_publishes_reports(spark, tmp_path, capsys):
    csv_dir = tmp_path / "files"
    warehouse = tmp_path / "warehouse"
    reports = tmp_path / "reports"
    csv_dir.mkdir()
    write_csv(
        csv_dir / "sound.csv", make_raw_record(), make_raw_record(sale_quantity="many")
    )
    (csv_dir / "broken.csv").write_text("id\n1\n")
    deliveries = write_table(
        tmp_path / "new.parquet", "staged_batches", [make_staged_record()]
    )

    assert run("import-files", source=csv_dir, target=warehouse) == 0
    assert "broken.csv" in capsys.readouterr().out
    assert run("load-staged", target=warehouse) == 0
    assert run("load-deliveries", source=deliveries, target=warehouse) == 0
    assert run("repair-keys", target=warehouse) == 0
    assert run("compact", target=warehouse) == 0
    assert run("publish-reports", source=warehouse, target=reports) == 0

    top_stores_df = (
        TableStore(spark, str(reports)).current().read("store_top5_by_revenue")
    )
    assert top_stores_df.collect() == [("store name", 2)]
    assert TableStore(spark, str(warehouse)).current().read("quarantine").count() == 1


def test_staging_warehouse_and_reports_round_trip_through_database(
    spark, configure, tmp_path
):
    database = create_embedded_database(spark)
    settings = {"url": database.url, **database.properties}
    configure({SETTINGS_PREFIX + name: value for name, value in settings.items()})
    csv_dir, staged, loaded, fetched, reports = (tmp_path / name for name in "abcde")
    csv_dir.mkdir()
    write_csv(
        csv_dir / "export.csv",
        make_raw_record(),
        make_raw_record(sale_total_price="2.50"),
    )

    assert run("import-files", source=csv_dir, target=staged) == 0
    assert run("send-staging", source=staged) == 0
    assert run("fetch-staging", target=loaded) == 0
    assert run("load-staged", target=loaded) == 0
    assert run("send-warehouse", source=loaded, keys="ids") == 0
    assert run("fetch-warehouse", target=fetched) == 0
    assert run("query", name="store_avg_check", source=fetched, target=reports) == 0
    assert run("send-reports", source=reports) == 0
    assert database.read("store_avg_check").collect() == [("store name", 1.75)]


def test_incomplete_extract_exports_only_without_key_constraints(
    spark, configure, tmp_path
):
    database = create_embedded_database(spark)
    configure({f"{SETTINGS_PREFIX}url": database.url})
    # Synthetic state row with a null country_id.
    extract = write_data_dir(
        tmp_path, wh_lookup=[{"id": 1, "dim_name": "state", "name": "Nowhere"}]
    )

    with pytest.raises(Exception, match="cannot accept a NULL"):
        run("send-warehouse", source=extract, keys="ids")
    assert run("send-warehouse", source=extract, keys="none") == 0
    assert database.read("state").collect() == [(1, "Nowhere", None)]


def test_audits_find_duplicate_and_orphaned_keys_in_imported_warehouse(spark, tmp_path):
    duplicate_stores = [{"id": 1, "name": "Twin"}, {"id": 2, "name": "Twin"}]
    extract = write_data_dir(
        tmp_path / "extract", wh_store=duplicate_stores, wh_fact=facts({"seller_id": 7})
    )
    warehouse = tmp_path / "warehouse"
    audits = tmp_path / "audits"
    assert run("adopt", source=extract, target=warehouse) == 0
    for name in ("check_unique", "check_foreign_keys"):
        assert run("query", name=name, source=warehouse, target=audits) == 0

    snapshot = TableStore(spark, str(audits)).current()
    assert snapshot.read("check_unique").collect() == [("store", 1, 2, 2)]
    orphaned_keys = {"customer_id": 1, "seller_id": 7, "product_id": 1}
    expected = {
        ("fact_sales", column, value, 1, 1): 1
        for column, value in orphaned_keys.items()
    }
    assert collect_row_counts(snapshot.read("check_foreign_keys")) == expected


def test_stream_job_writes_all_four_outputs(spark, tmp_path, empty_dir):
    input_dir = tmp_path / "inbox"
    target = tmp_path / "live"
    input_dir.mkdir()
    write_table(
        input_dir / "1.parquet",
        "staged_batches",
        [make_staged_record(), make_staged_record(sale_date="never")],
    )
    assert run("stream", source=input_dir, warehouse=empty_dir, target=target) == 0

    for name in ("fact_sales", "quarantine"):
        assert spark.read.parquet(str(target / "facts" / name)).count() == 1
    for name in ("monthly", "daily", "customers"):
        snapshot = TableStore(spark, str(target / name)).current()
        assert [snapshot.read(table).count() for table in snapshot.tables] == [1]


def test_list_queries_prints_names_and_descriptions(capsys):
    assert run("list-queries") == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert ["time_yearly_trends", "Revenue for each year."] in lines


@pytest.mark.usefixtures("spark")
def test_rejected_load_exits_with_error_and_publishes_no_reports(tmp_path, caplog):
    source = write_csv(tmp_path / "export.csv", make_raw_record(product_name=""))
    assert (
        run("run-all", source=source, warehouse=tmp_path / "w", reports=tmp_path / "r")
        == 1
    )
    assert "'product': 1" in caplog.text
    assert not (tmp_path / "r").exists()


@pytest.mark.usefixtures("spark")
def test_job_fails_on_missing_or_invalid_settings(tmp_path):
    with pytest.raises(SystemExit):
        run("load", source=tmp_path)
    assert run("load", source=tmp_path, target="") == 1
    assert run("send-reports", source=tmp_path) == 1
    assert run("query", name="no_such_query", source=tmp_path) == 1


@pytest.mark.usefixtures("spark")
def test_job_logs_missing_upstream_table(tmp_path, caplog):
    assert run("load-staged", target=tmp_path) == 1
    assert "no table staging" in caplog.text
