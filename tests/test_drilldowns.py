"""Test edge cases in the drilldown reports. All people and companies are fictional."""

from collections import Counter

from tests.compare import collect_row_counts
from tests.made_up import make_staged_record, write_data_dir
from tillhouse.drilldowns.directories import people_on_file
from tillhouse.drilldowns.intake import ignored_supplier_changes


def test_reports_supplier_address_changes_in_later_batches(spark, tmp_path):
    supplier = {"supplier_name": "Acme", "supplier_email": None, "supplier_phone": None}
    addresses = ["Old Road", "New Road", None, "New Road", "Far Road"]
    data_dir = write_data_dir(
        tmp_path,
        wh_supplier=[{"id": 1, "name": "Acme", "address": "Old Road"}],
        staged_batches=[
            make_staged_record(n, supplier_address=a, **supplier)
            for n, a in enumerate(addresses)
        ],
    )
    expected = [(1, "Old Road", "New Road"), (1, "Old Road", "Far Road")]
    assert collect_row_counts(ignored_supplier_changes(spark, data_dir)) == Counter(
        expected
    )


def test_people_with_same_name_match_only_on_same_nonempty_email(spark, tmp_path):
    def make_people(*emails):
        return [
            {"id": n, "first_name": "Kim", "email": email}
            for n, email in enumerate(emails)
        ]

    data_dir = write_data_dir(
        tmp_path,
        wh_customer=make_people(None, None, "", "kim@example.com"),
        wh_seller=make_people("kim@example.com", ""),
    )
    assert collect_row_counts(
        people_on_file(spark, data_dir).drop("first_name", "last_name")
    ) == Counter(
        [
            (None, 0, None),
            (None, 1, None),
            ("", 2, None),
            ("", None, 1),
            ("kim@example.com", 3, 0),
        ]
    )
