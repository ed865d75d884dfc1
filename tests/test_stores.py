"""Round trips of the stored catalog, metrics, bounds and models."""

from __future__ import annotations

from decimal import Decimal

from shelfwise.sources import catalog as C


def test_catalog_json_round_trip(spark, tmp_path):
    cat = spark.createDataFrame(
        [
            ("1000001", " Seed Mix 1 unit - Rs 99", "Garden", "Seeds", Decimal("99.00"), None, 3),
            ("1000002", "Trowel", None, None, None, "123", None),
        ],
        "product_id string, product_name string, category string, sub_category string, "
        "mrp decimal(18,2), hsn_code string, supplier_id bigint",
    )
    path = str(tmp_path / "catalog")
    C.write_catalog_json(cat, path)
    back = C.read_catalog_json(spark, path)
    assert sorted(back.collect()) == sorted(cat.collect())
    array_file = tmp_path / "master.json"
    # A made-up product master in the JSON-array form.
    array_file.write_text('[{"product_id": 1000003, "product_name": "Honey", "mrp": 249}]')
    one = C.read_catalog_json(spark, str(array_file), array=True).first()
    assert one.product_id == "1000003" and one.mrp == Decimal("249.00")
