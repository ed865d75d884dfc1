"""Order pricing, numbering and reorder messages."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from shelfwise.operators import orders as O


def test_price_example(spark):
    qty = spark.createDataFrame([("101", 42)], "product_id string, qty bigint")
    catalog = spark.createDataFrame([], "product_id string, mrp decimal(18,2)")
    r = O.price_orders(qty, catalog).first()
    assert (r.rate, r.amount, r.tax, r.total, r.discount, r.grand_total) == (
        Decimal("100.00"), Decimal("4200.00"), Decimal("756.00"), Decimal("4956.00"),
        Decimal("49.56"), Decimal("4906.44"),
    )


def test_purchase_order_shape(spark):
    qty = spark.createDataFrame([("101", 42)], "product_id string, qty bigint")
    catalog = spark.createDataFrame(
        [("101", "Soap", Decimal("10.00"), None, 1)],
        "product_id string, product_name string, mrp decimal(18,2), hsn_code string, supplier_id bigint",
    )
    suppliers = spark.createDataFrame(
        [(1, "Supplier One", "Town", "Addr 1", "TX1", None)],
        "supplier_id bigint, supplier_name string, city_name string, address string, tax_code string, contact_email string",
    )
    priced = O.price_orders(qty, catalog)
    po = O.purchase_orders(priced, catalog, suppliers, dt.date(2026, 2, 1)).first()
    assert po.po_number == "PO-20260201-101" and po.po_date == "01-02-2026"
    assert po.expiry_date == dt.date(2026, 2, 8)
    assert po.items[0].hsn_code == "34019011" and po.items[0].amount == po.total_amount
    doc = O.order_documents(O.purchase_orders(priced, catalog, suppliers, dt.date(2026, 2, 1))).first()
    assert doc.subject == "Purchase Order PO-20260201-101 - Supplier One"
    assert "<td>1</td>" in doc.body and doc.file_name == "PO-20260201-101.html"


def test_reorder_payload_keeps_field_order(spark):
    lines = spark.createDataFrame(
        [("101", "Avon", 1.0, 7.0, 6.0, 42)],
        "product_id string, city_name string, stock_quantity double, avg_3 double, avg_7 double, qty bigint",
    )
    row = O.reorder_payloads(lines).first()
    payload = json.loads(row.payload)
    assert list(payload) == [
        "action", "product_id", "qty", "priority", "reason", "suggested_eta_days", "requested_by",
    ]
    assert payload["reason"] == "stock_quantity 1 < 20% of 3-day avg (7.0)"


def test_outbox_rerun_replaces_only_its_run(spark, tmp_path):
    from shelfwise.sources.outbox import read_outbox, write_outbox

    schema = (
        "message_id string, po_number string, channel string, recipient string, subject string, "
        "grand_total decimal(18,2), body string"
    )
    path = str(tmp_path / "outbox")

    def msgs(*ids):
        return spark.createDataFrame([(i, i, "email", None, "s", Decimal("1.00"), "b") for i in ids], schema)

    write_outbox(msgs("a1", "a2"), path, "run-a")
    write_outbox(msgs("b1"), path, "run-b")
    write_outbox(msgs("a3"), path, "run-a")
    write_outbox(msgs("c1"), path, "007")
    got = {(r.run_id, r.message_id) for r in read_outbox(spark, path).collect()}
    assert got == {("run-a", "a3"), ("run-b", "b1"), ("007", "c1")}
    assert [r.message_id for r in read_outbox(spark, path, "007").collect()] == ["c1"]
