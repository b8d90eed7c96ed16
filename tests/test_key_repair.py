"""Test deduplication of dimension rows. All names are fictional."""

from collections import Counter

from tests.compare import collect_row_counts
from tests.made_up import facts, write_data_dir
from tillhouse.plans.key_repair import repair_keys
from tillhouse.warehouse.loading import shallow_clone_warehouse


def test_city_deduplication_cascades_to_stores_and_remaps_foreign_keys(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data",
        wh_city=[
            {"id": 1, "name": "Oak", "country_id": 1},
            {"id": 2, "name": "Oak", "country_id": 1},
            {"id": 3, "name": "oak", "country_id": 1},
        ],
        wh_store=[
            {"id": 1, "name": "Paws", "city_id": 2, "phone": "kept"},
            {"id": 2, "name": "Paws", "city_id": 1, "phone": "dropped"},
            {"id": 3, "name": "Paws", "city_id": 1, "location": ""},
        ],
        wh_supplier=[{"id": n, "name": "Acme", "city_id": 2} for n in (5, 6, 7)],
        wh_product=[{"id": 1, "name": "Lead", "supplier_id": 6}],
        wh_fact=facts(
            {"store_id": 2}, {"store_id": 2}, {"store_id": 3}, {"store_id": 99}
        ),
    )
    store = shallow_clone_warehouse(spark, data_dir, str(tmp_path / "copy"))
    assert collect_row_counts(repair_keys(spark, store.folder.location)) == Counter(
        [
            ("city", 2, 1, 4),
            ("store", 2, 1, 2),
            ("supplier", 6, 5, 1),
            ("supplier", 7, 5, 0),
        ]
    )

    repaired_snapshot = store.current()
    assert sorted(repaired_snapshot.read("city").select("id").collect()) == [(1,), (3,)]
    stores = repaired_snapshot.read("store").select("id", "city_id", "phone").collect()
    assert sorted(stores) == [(1, 1, "kept"), (3, 1, None)]
    assert repaired_snapshot.read("supplier").select("id", "city_id").collect() == [
        (5, 1)
    ]
    assert repaired_snapshot.read("product").first().supplier_id == 5
    sales = repaired_snapshot.read("fact_sales").select("id", "store_id").collect()
    assert sorted(sales) == [(1, 1), (2, 1), (3, 3), (4, 99)]

    assert repair_keys(spark, store.folder.location).isEmpty()
    assert store.current() == repaired_snapshot
