"""Pricing, purchase orders, order documents and reorder messages.

Money is exact ``decimal(18,2)``: amount = qty * rate, tax = amount * 18 / 100,
total = amount + tax, discount = 1% of the taxed total rounded half up to
cents, grand total = total - discount. The catalog and supplier tables are
dimensions joined on their keys; suppliers are a fixed short list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import bround, whole
from shelfwise.settings import DEFAULT, Settings

MONEY = "decimal(18,2)"

SUPPLIER_FIELDS = ["supplier_id", "supplier_name", "address", "tax_code", "contact_email"]


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def price_orders(quantities: DataFrame, catalog: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Price each product's order quantity from its list price (or the default)."""
    rates = catalog.select("product_id", F.col("mrp").alias("_mrp"))
    joined = quantities.select("product_id", "qty").join(rates, "product_id", "left")
    rate = F.coalesce(F.col("_mrp"), F.lit(settings.default_rate)).cast(MONEY)
    amount = _money(F.col("qty").cast("decimal(20,0)") * F.col("rate"))
    df = joined.select("product_id", "qty", rate.alias("rate")).withColumn("amount", amount)
    df = df.withColumn(
        "tax", _money(F.col("amount") * F.lit(settings.tax_percent) / F.lit(100))
    )
    df = df.withColumn("total", _money(F.col("amount") + F.col("tax")))
    df = df.withColumn(
        "discount", F.round(F.col("total") * F.lit(settings.discount_rate), 2).cast(MONEY)
    )
    return df.withColumn("grand_total", _money(F.col("total") - F.col("discount")))


def purchase_orders(
    priced: DataFrame,
    catalog: DataFrame,
    suppliers: DataFrame,
    as_of: dt.date,
    priority: str = "HIGH",
    settings: Settings = DEFAULT,
) -> DataFrame:
    """One nested purchase order per priced product.

    The order number is derived from the as-of date and the product id, so a
    rerun for the same day produces the same numbers.
    """
    day = F.lit(as_of)
    cat = catalog.select(
        "product_id",
        F.col("product_name").alias("_name"),
        F.col("hsn_code").alias("_hsn"),
        F.col("supplier_id").alias("_supplier_id"),
    )
    sup = suppliers.select(
        F.col("supplier_id").alias("_supplier_id"),
        F.struct(*[F.col(c) for c in SUPPLIER_FIELDS]).alias("supplier"),
    )
    df = priced.join(cat, "product_id", "left").join(sup, "_supplier_id", "left")
    po_number = F.concat(F.lit("PO-"), F.date_format(day, "yyyyMMdd"), F.lit("-"), F.col("product_id"))
    name = F.coalesce(F.col("_name"), F.concat(F.lit("Product "), F.col("product_id")))
    item = F.struct(
        F.col("product_id").alias("product_code"),
        name.alias("product_name"),
        F.coalesce(F.col("_hsn"), F.lit(settings.default_hsn_code)).alias("hsn_code"),
        F.col("qty").alias("quantity"),
        F.lit("units").alias("units"),
        F.col("rate").alias("rate"),
        F.lit(settings.tax_percent).alias("tax"),
        F.col("total").alias("amount"),
    )
    return df.select(
        po_number.alias("po_number"),
        "product_id",
        F.date_format(day, "dd-MM-yyyy").alias("po_date"),
        F.date_add(day, settings.order_expiry_days).alias("expiry_date"),
        F.lit(priority).alias("priority"),
        "supplier",
        F.array(item).alias("items"),
        F.col("total").alias("total_amount"),
        "discount",
        "grand_total",
    )


def _money_text(c: Column) -> Column:
    return F.format_number(c, 2)


def _escape(c: Column) -> Column:
    """Escape the HTML special characters of a text column."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


def order_documents(orders: DataFrame, keep: tuple[Column, ...] = ()) -> DataFrame:
    """Mail-merge each order: subject, an HTML body with numbered items, a file name.

    ``keep`` adds further columns of the order to the output.
    """
    supplier_name = F.coalesce(F.col("supplier.supplier_name"), F.lit("Unknown supplier"))
    rows = F.transform(
        F.col("items"),
        lambda it, i: F.concat(
            F.lit("<tr><td>"),
            (i + 1).cast("string"),
            F.lit("</td><td>"),
            _escape(it["product_code"]),
            F.lit("</td><td>"),
            _escape(it["product_name"]),
            F.lit("</td><td>"),
            _escape(it["hsn_code"]),
            F.lit("</td><td>"),
            it["quantity"].cast("string"),
            F.lit(" "),
            it["units"],
            F.lit("</td><td>"),
            _money_text(it["rate"]),
            F.lit("</td><td>"),
            it["tax"].cast("string"),
            F.lit("%</td><td>"),
            _money_text(it["amount"]),
            F.lit("</td></tr>"),
        ),
    )
    body = F.concat(
        F.lit("<html><body><h2>Purchase Order "),
        _escape(F.col("po_number")),
        F.lit("</h2><p>Date: "),
        F.col("po_date"),
        F.lit(" &middot; Valid until: "),
        F.date_format("expiry_date", "dd-MM-yyyy"),
        F.lit(" &middot; Priority: "),
        F.col("priority"),
        F.lit("</p><p>Supplier: "),
        _escape(supplier_name),
        F.lit("<br>"),
        _escape(F.coalesce(F.col("supplier.address"), F.lit(""))),
        F.lit("<br>Tax code: "),
        _escape(F.coalesce(F.col("supplier.tax_code"), F.lit(""))),
        F.lit("</p><table><tr><th>#</th><th>Code</th><th>Product</th><th>HSN</th>"
              "<th>Quantity</th><th>Rate</th><th>Tax</th><th>Amount</th></tr>"),
        F.array_join(rows, ""),
        F.lit("</table><p>Total: "),
        _money_text(F.col("total_amount")),
        F.lit("<br>Discount: "),
        _money_text(F.col("discount")),
        F.lit("<br>Grand total: "),
        _money_text(F.col("grand_total")),
        F.lit("</p></body></html>"),
    )
    subject = F.concat(F.lit("Purchase Order "), F.col("po_number"), F.lit(" - "), supplier_name)
    file_name = F.concat(F.replace(F.col("po_number"), F.lit("/"), F.lit("_")), F.lit(".html"))
    return orders.select(
        "po_number",
        "product_id",
        subject.alias("subject"),
        body.alias("body"),
        file_name.alias("file_name"),
        "grand_total",
        *keep,
    )


def outbox_messages(orders: DataFrame, run_id: str) -> DataFrame:
    """Outbox rows for orders: one email per order, addressed to the supplier."""
    df = order_documents(orders, keep=(F.col("supplier.contact_email").alias("recipient"),))
    return df.select(
        F.lit(run_id).alias("run_id"),
        F.concat(F.lit(run_id + "/"), F.col("po_number")).alias("message_id"),
        "po_number",
        F.lit("email").alias("channel"),
        "recipient",
        "subject",
        "grand_total",
        "body",
    )


def reorder_payloads(restock: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One JSON raise-order message per restock line, null fields kept."""
    reason = F.concat(
        F.lit("stock_quantity "),
        whole("stock_quantity").cast("string"),
        F.lit(" < 20% of 3-day avg ("),
        F.format_string("%.1f", bround("avg_3", 1)),
        F.lit(")"),
    )
    df = restock.select(
        "product_id",
        "city_name",
        F.lit("raise_po").alias("action"),
        "qty",
        F.lit("urgent").alias("priority"),
        reason.alias("reason"),
        F.lit(settings.eta_days).alias("suggested_eta_days"),
        F.lit(settings.requested_by).alias("requested_by"),
    )
    payload = F.to_json(
        F.struct(
            "action", "product_id", "qty", "priority", "reason", "suggested_eta_days", "requested_by"
        ),
        {"ignoreNullFields": "false"},
    )
    return df.withColumn("payload", payload)


def supplier_exposure(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier: urgent products ordered, units and order value.

    Shows which suppliers carry most of the current shortage; orders without
    a known supplier are grouped under a null supplier.
    """
    df = orders.select(
        F.col("supplier.supplier_id").alias("supplier_id"),
        "product_id",
        F.col("items")[0]["quantity"].alias("qty"),
        "grand_total",
    )
    agg = df.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("qty").alias("units"),
        F.sum("grand_total").cast(MONEY).alias("order_value"),
    )
    names = suppliers.select("supplier_id", "supplier_name", "city_name")
    return agg.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "city_name", "products", "units", "order_value"
    )
