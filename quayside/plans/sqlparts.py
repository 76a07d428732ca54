"""Building blocks of the reference SQL (DuckDB dialect) that states, in plain
SQL over the landing tables, what several queries return.

``latest`` picks each key's newest version (ordering column, then landing
hour, NULL lowest); ``images`` picks each enveloped row's latest after-image
by log position and extracts typed fields from its JSON.
"""

from __future__ import annotations

BATCH = "year * 1000000 + month * 10000 + day * 100 + hour"


def latest(name: str, table: str, key: str, order: str, where: str = "") -> str:
    cond = f"WHERE {where}" if where else ""
    return (f"{name} AS (SELECT * FROM {table} {cond} QUALIFY row_number() OVER ("
            f"PARTITION BY {key} ORDER BY {order} DESC NULLS LAST, {BATCH} DESC) = 1)")


def images(name: str, schema: str, table: str, fields: dict[str, str], before: str = "") -> str:
    """Latest after-image per key; the first field is the key."""
    cols = []
    for field, dtype in fields.items():
        if dtype == "VARCHAR":
            cols.append(f"json_extract_string(after_json, '$.{field}') AS {field}")
        else:
            cols.append(f"CAST(json_extract(after_json, '$.{field}') AS {dtype}) AS {field}")
    key = next(iter(fields))
    cond = f" AND ts < TIMESTAMP '{before}'" if before else ""
    return (f"{name} AS (SELECT {', '.join(cols)} FROM change_envelopes "
            f"WHERE source_schema = '{schema}' AND source_table = '{table}' "
            f"AND after_json IS NOT NULL{cond} QUALIFY row_number() OVER (PARTITION BY "
            f"CAST(json_extract(after_json, '$.{key}') AS BIGINT) ORDER BY position DESC) = 1)")


def day(col: str) -> str:
    """A day number as a DATE."""
    return f"(DATE '1970-01-01' + CAST({col} AS INTEGER))"


def month_of_day(col: str) -> str:
    return f"CAST(date_trunc('month', {day(col)}) AS DATE)"


LINES = latest("lines", "sales_invoice_lines", "invoicelineid", "lasteditedwhen")
INVOICES = latest("invoices", "sales_invoices", "invoiceid", "lasteditedwhen")
ORDERS = latest("orders", "sales_orders", "orderid", "lasteditedwhen")
ORDER_LINES = latest("order_lines", "sales_order_lines", "orderlineid", "lasteditedwhen")
CUSTOMERS = latest("customers", "sales_customers", "customerid", "validfrom")
PEOPLE = latest("people", "application_people", "personid", "validfrom")
CITIES = latest("cities", "application_cities", "cityid", "validfrom")
ITEMS = latest("items", "warehouse_stock_items", "stockitemid", "validfrom")
LEDGER = latest("ledger", "sales_customer_transactions", "customertransactionid", "lasteditedwhen")
MOVES = latest("moves", "warehouse_stock_item_transactions", "stockitemtransactionid",
               "lasteditedwhen")

# Priced current lines joined to their current invoice.
SALES = (f"{LINES}, {INVOICES}, sales AS (SELECT l.*, i.customerid AS inv_customer, "
         f"i.salespersonpersonid AS inv_salesperson, {day('i.invoicedate')} AS invoice_date "
         f"FROM lines l JOIN invoices i ON l.invoiceid = i.invoiceid "
         f"WHERE l.unitprice IS NOT NULL)")

HOLDINGS = images("holdings", "warehouse", "stock_item_holdings", {
    "stockitemid": "BIGINT", "quantityonhand": "INTEGER", "reorderlevel": "INTEGER",
    "targetstocklevel": "INTEGER"})
