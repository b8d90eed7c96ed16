"""Test loading CSV files as a batch. All records and the malformed file are synthetic."""

from decimal import Decimal

from tests.compare import collect_row_counts
from tests.made_up import make_raw_record
from tests.test_cli import run, write_csv
from tillhouse.model.tables import TABLES
from tillhouse.plans.file_load import load_files
from tillhouse.plans.staging import TYPED_STAGING, get_rejected_files
from tillhouse.sources.store import TableStore


def load(spark, tmp_path):
    summary = load_files(
        spark, str(tmp_path / "in"), str(tmp_path / "warehouse")
    ).collect()
    assert sorted(row.table_name for row in summary) == sorted(TABLES)
    return {row.table_name: row[1:] for row in summary}


def test_loads_each_file_once_and_accepts_corrected_file(spark, tmp_path):
    input_dir = tmp_path / "in"
    store = TableStore(spark, str(tmp_path / "warehouse"))
    input_dir.mkdir()
    for name in ("1.csv", "same content.csv"):
        write_csv(
            input_dir / name,
            make_raw_record(sale_total_price="1.005"),
            make_raw_record(sale_date="never"),
        )
    (input_dir / "2.csv").write_text("id\n1\n")

    first_summary = load(spark, tmp_path)
    assert first_summary["fact_sales"] == (True, 2, 0, 2, Decimal("2.02"))
    assert first_summary["customer"] == (True, 1, 0, 1, None)
    snapshot = store.current()
    assert collect_row_counts(
        get_rejected_files(snapshot).select("file_name", "status")
    ) == {("2.csv", "bad_header"): 1}
    assert collect_row_counts(snapshot.read(TYPED_STAGING).select("sale_quantity")) == {
        (1,): 4
    }

    assert load(spark, tmp_path)["fact_sales"] == (True, 0, 0, 2, 0)
    assert all(store.current().tables[name] == snapshot.tables[name] for name in TABLES)

    write_csv(
        input_dir / "2.csv", make_raw_record(), make_raw_record(sale_customer_id="2")
    )
    third_summary = load(spark, tmp_path)
    assert third_summary["fact_sales"] == (True, 2, 0, 4, 2)
    assert third_summary["customer"] == (True, 1, 1, 2, None)


def test_missing_product_name_rejects_all_new_files_until_fixed(spark, tmp_path):
    (tmp_path / "in").mkdir()
    write_csv(tmp_path / "in" / "1.csv", make_raw_record())
    write_csv(
        tmp_path / "in" / "2.csv", make_raw_record(sale_product_id="2", product_name="")
    )
    assert run("load-files", source=tmp_path / "in", target=tmp_path / "warehouse") == 1
    assert "fact_sales" not in TableStore(spark, str(tmp_path / "warehouse")).current()

    write_csv(tmp_path / "in" / "2.csv", make_raw_record(sale_product_id="2"))
    assert load(spark, tmp_path)["fact_sales"] == (True, 2, 0, 2, 2)


def test_empty_directory_loads_no_rows(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert set(load(spark, tmp_path).values()) == {
        (True, 0, 0, 0, None),
        (True, 0, 0, 0, 0),
    }
