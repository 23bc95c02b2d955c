"""Declared shop schema, constraint checks, cascade delete and a validated load.

The shop tables were declared with keys, NOT NULL, length and CHECK
constraints and foreign keys. Parquet tables do not enforce these, so the
constraints are expressed as checks that report violating rows, and the
validated load quarantines them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators import integrity as I
from tabula.operators.cleaning import drop_copies
from tabula.session import output_path, run_id, source_key
from tabula.sources.tables import create_database, create_table, insert_rows, read_table, write_table

# input table -> (catalog name, primary key, declared columns)
SHOP_TABLES = {
    "shop_customers": ("customers", "customer_id",
                       "customer_id BIGINT, full_name STRING, email STRING, created_at TIMESTAMP_NTZ"),
    "shop_products": ("products", "product_id",
                      "product_id BIGINT, product_name STRING, category STRING, price DECIMAL(10,2), stock INT"),
    "shop_orders": ("orders", "order_id",
                    "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, status STRING, "
                    "total_amount DECIMAL(10,2)"),
    "shop_order_items": ("order_items", "order_item_id",
                         "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, "
                         "unit_price DECIMAL(10,2)"),
    "shop_payments": ("payments", "payment_id",
                      "payment_id BIGINT, order_id BIGINT, payment_date TIMESTAMP_NTZ, amount DECIMAL(10,2), "
                      "payment_method STRING, status STRING"),
}

# Column defaults of the declared tables: statuses default to PENDING and
# SUCCESS; timestamps default to the load time.
DEFAULTS = {
    "shop_customers": {"created_at": "LOCALTIMESTAMP()"},
    "shop_orders": {"order_date": "LOCALTIMESTAMP()", "status": "'PENDING'"},
    "shop_payments": {"payment_date": "LOCALTIMESTAMP()", "status": "'SUCCESS'"},
}

REQUIRED = {
    "shop_customers": ["full_name", "email"],
    "shop_products": ["product_name", "price", "stock"],
    "shop_orders": ["total_amount"],
    "shop_order_items": ["order_id", "product_id", "quantity", "unit_price"],
    "shop_payments": ["amount"],
}
MAX_LENGTHS = {
    "shop_customers": {"full_name": 100, "email": 100},
    "shop_products": {"product_name": 100, "category": 50},
    "shop_orders": {"status": 20},
    "shop_payments": {"payment_method": 50, "status": 20},
}
# CHECK constraints as (column, condition that a violating row meets).
CHECKS = {
    "shop_products": [("stock", lambda: F.col("stock") < 0)],
    "shop_order_items": [("quantity", lambda: F.col("quantity") <= 0)],
}
# (child table, column, parent table, parent key)
FOREIGN_KEYS = [
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_order_items", "order_id", "shop_orders", "order_id"),
    ("shop_order_items", "product_id", "shop_products", "product_id"),
    ("shop_payments", "order_id", "shop_orders", "order_id"),
]


def _ddl(table: str) -> str:
    defaults = DEFAULTS.get(table, {})
    cols = []
    for part in SHOP_TABLES[table][2].split(", "):
        name = part.split()[0]
        cols.append(f"{part} DEFAULT {defaults[name]}" if name in defaults else part)
    return ", ".join(cols)


def row_rules(table: str, required: list[str] | None = None, names: dict[str, str] | None = None) -> list[I.RowRule]:
    """The declared per-row rules of a table; ``names`` renames the rule kinds."""
    names = names or {}
    rules = [I.not_null(c, names.get("not_null", "not_null")) for c in (required or REQUIRED.get(table, []))]
    rules += [I.max_length(c, n, names.get("max_length", "max_length")) for c, n in MAX_LENGTHS.get(table, {}).items()]
    rules += [I.check(c, v(), names.get("check", "check")) for c, v in CHECKS.get(table, [])]
    return rules


def check_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """NOT NULL, length and CHECK violations per row and column of the five tables.

    Repeated rows give repeated violation rows, which the final ``distinct``
    over the (small) violations removes; the tables themselves are not shuffled.
    """
    parts = [I.check_rows(tables[t], t, SHOP_TABLES[t][1], row_rules(t)) for t in SHOP_TABLES]
    return reduce(DataFrame.unionByName, parts).distinct()


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key violations of the five tables and emails shared by customers."""
    parts = [I.check_unique(tables[t], t, SHOP_TABLES[t][1]) for t in SHOP_TABLES]
    parts.append(I.check_unique_across(tables["shop_customers"], "shop_customers", "email", "customer_id"))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    parts = [
        I.check_foreign_key(tables[c], c, SHOP_TABLES[c][1], col, tables[p], key)
        for c, col, p, key in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def cancelled_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.upper(F.trim("status")) == "CANCELLED").select("order_id")


def cascade_delete(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete cancelled orders with their items; an order with any payment is blocked."""
    # Whole-row dedupe: surviving rows are written out, so rows that share an id but differ are kept.
    orders = tables["shop_orders"].distinct()
    items = tables["shop_order_items"].distinct()
    return I.cascade_delete(orders, items, tables["shop_payments"], cancelled_orders(orders), "order_id")


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by rows that differ; mere repeats of a row are no conflict.

    Only the rows of keys that occur more than once are compared as a whole.
    """
    repeated = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    rows = df.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left_semi").distinct()
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select(key)


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every broken constraint as ``table_name, row_id, rule``.

    The tables are checked as they are, and repeats are removed from the (small) violations.
    """
    names = {"not_null": "missing_required", "max_length": "too_long", "check": "check_failed"}

    def broken(rows: DataFrame, table: str, row_id: str, rule: str) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"), F.lit(rule).alias("rule"))

    parts = []
    for t, (_, key, ddl) in SHOP_TABLES.items():
        required = [c.split()[0] for c in ddl.split(", ")] if t == "shop_order_items" else None
        parts.append(I.check_rows(tables[t], t, key, row_rules(t, required, names)).select("table_name", "row_id", "rule"))
        parts.append(broken(conflicting_keys(tables[t], key), t, key, "duplicate_key"))
    shared = I.holders_of_shared_values(tables["shop_customers"], "email", "customer_id")
    parts.append(broken(shared, "shop_customers", "customer_id", "duplicate_email"))
    for c, col, p, key in FOREIGN_KEYS:
        fk = I.check_foreign_key(tables[c], c, SHOP_TABLES[c][1], col, tables[p], key)
        parts.append(broken(fk, c, "child_id", "missing_parent"))
    return reduce(DataFrame.unionByName, parts).distinct()


# ---------------------------------------------------------------- jobs


def read_shop(spark: SparkSession, root: str, declared: bool = False) -> dict[str, DataFrame]:
    """The five shop tables; with ``declared`` they are read with the declared column types."""
    return {t: read_table(spark, root, t, SHOP_TABLES[t][2] if declared else None) for t in SHOP_TABLES}


def check_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return check_rows(read_shop(spark, root))


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return check_unique(read_shop(spark, root))


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return check_foreign_keys(read_shop(spark, root))


def cascade_delete_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-order outcome, then the surviving orders and items, and return the outcome.

    The survivors are derived from the written outcome, so the requested and
    blocked orders are worked out once.
    """
    out = output_path(spark, "shop", "cascade_delete", source_key(root))
    tables = read_shop(spark, root)
    outcome, _, _ = cascade_delete(tables)
    outcome = write_table(outcome, f"{out}/outcome")
    deleted = outcome.where(F.col("outcome") == "deleted").select("order_id")
    orders = tables["shop_orders"].distinct()
    items = tables["shop_order_items"].distinct()
    write_table(orders.join(deleted, "order_id", "left_anti"), f"{out}/orders")
    write_table(items.join(deleted, "order_id", "left_anti"), f"{out}/order_items")
    return outcome


def declare_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str = "shop") -> DataFrame:
    """Recreate the shop database with its five typed tables and append the rows.

    The database gets a fresh location in the shared folder on each run,
    so a rerun leaves exactly the same tables. Returns row counts.
    """
    create_database(spark, database, output_path(spark, "catalog", f"{database}-{run_id()}"))
    counts = []
    for t, (name, _, ddl) in SHOP_TABLES.items():
        qualified = f"{database}.{name}"
        create_table(spark, qualified, _ddl(t))
        insert_rows(tables[t].select(*[c.split()[0] for c in ddl.split(", ")]), qualified)
        counts.append(spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    # Written, so that the counts outlive the next run, which drops these tables.
    return write_table(reduce(DataFrame.unionByName, counts), output_path(spark, "shop", "declared", run_id()))


def declare_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return declare_tables(spark, read_shop(spark, root))


def load_validated(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Check every declared constraint, write the quarantine and clean tables, return the violations.

    One job finds all violations; then each table is written in one pass
    with its rows split into ``state=clean`` and ``state=quarantine``
    partitions (quarantined rows carry their rules). Outputs are
    overwritten, so a rerun replaces earlier output.
    """
    found = write_table(violations(tables), f"{out}/violations")
    for t, (name, key, _) in SHOP_TABLES.items():
        rules = found.where(F.col("table_name") == t).groupBy(F.col("row_id").alias(key)).agg(
            F.sort_array(F.collect_set("rule")).alias("rules")
        )
        rows = tables[t].distinct().join(rules, key, "left")
        state = F.when(F.col("rules").isNull(), "clean").otherwise("quarantine")
        rows.withColumn("state", state).write.mode("overwrite").partitionBy("state").parquet(f"{out}/tables/{name}")
    return found


def clean_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The clean rows of one table written by ``load_validated``."""
    return spark.read.parquet(f"{out}/tables/{name}/state=clean").drop("rules")


def quarantined_rows(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The quarantined rows of one table written by ``load_validated``, with their broken rules."""
    return spark.read.parquet(f"{out}/tables/{name}/state=quarantine")


def load_validated_job(spark: SparkSession, root: str) -> DataFrame:
    return load_validated(spark, read_shop(spark, root, declared=True), output_path(spark, "shop", "validated", source_key(root)))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_KEYS = {t: v[1] for t, v in SHOP_TABLES.items()}

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value, COUNT(*) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING COUNT(*) >= 2 OR {k} IS NULL"
    for t, k in _KEYS.items()
) + """ UNION ALL SELECT 'shop_customers', 'email', email, COUNT(DISTINCT customer_id) FROM shop_customers
WHERE email IS NOT NULL GROUP BY email HAVING COUNT(DISTINCT customer_id) >= 2"""


def _rule_sql(t: str, required: list[str], names: dict[str, str]) -> str:
    k = _KEYS[t]
    parts = [f"SELECT '{t}' AS table_name, {k} AS row_id, '{c}' AS column_name, '{names['not_null']}' AS rule "
             f"FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NULL" for c in required]
    parts += [f"SELECT '{t}', {k}, '{c}', '{names['max_length']}' FROM (SELECT DISTINCT * FROM {t}) "
              f"WHERE length({c}) > {n}" for c, n in MAX_LENGTHS.get(t, {}).items()]
    checks = {"shop_products": ("stock", "stock < 0"), "shop_order_items": ("quantity", "quantity <= 0")}
    if t in checks:
        c, cond = checks[t]
        parts.append(f"SELECT '{t}', {k}, '{c}', '{names['check']}' FROM (SELECT DISTINCT * FROM {t}) WHERE {cond}")
    return " UNION ALL ".join(parts)


CHECK_ROWS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    _rule_sql(t, REQUIRED[t], {"not_null": "not_null", "max_length": "max_length", "check": "check"})
    for t in SHOP_TABLES
) + ")"

CHECK_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, {_KEYS[c]} AS child_id, '{col}' AS column_name, {col} AS missing_value FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {p} WHERE {key} IS NOT NULL)"
    for c, col, p, key in FOREIGN_KEYS
) + ")"

CASCADE_DELETE_SQL = """
WITH req AS (SELECT DISTINCT order_id FROM shop_orders WHERE upper(trim(status, ' ')) = 'CANCELLED'),
items AS (SELECT order_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY order_id)
SELECT req.order_id,
       CASE WHEN EXISTS (SELECT 1 FROM shop_payments p WHERE p.order_id = req.order_id) THEN 'blocked' ELSE 'deleted' END
         AS outcome,
       CASE WHEN EXISTS (SELECT 1 FROM shop_payments p WHERE p.order_id = req.order_id) THEN 0
            ELSE COALESCE(items.n, 0) END AS items_removed
FROM req LEFT JOIN items USING (order_id)
"""

DECLARE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{v[0]}' AS table_name, COUNT(*) AS row_count FROM {t}" for t, v in SHOP_TABLES.items()
)

LOAD_VALIDATED_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    [f"SELECT table_name, row_id, rule FROM ({_rule_sql(t, [c.split()[0] for c in SHOP_TABLES[t][2].split(', ')] if t == 'shop_order_items' else REQUIRED[t], {'not_null': 'missing_required', 'max_length': 'too_long', 'check': 'check_failed'})})" for t in SHOP_TABLES]
    + [f"SELECT '{t}', {k}, 'duplicate_key' FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING COUNT(*) >= 2"
       for t, k in _KEYS.items()]
    + ["""SELECT 'shop_customers', customer_id, 'duplicate_email' FROM shop_customers WHERE email IN (
         SELECT email FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(DISTINCT customer_id) >= 2)"""]
    + [f"SELECT '{c}', {_KEYS[c]}, 'missing_parent' FROM {c} WHERE {col} IS NOT NULL "
       f"AND {col} NOT IN (SELECT {key} FROM {p} WHERE {key} IS NOT NULL)" for c, col, p, key in FOREIGN_KEYS]
) + ")"


# ---------------------------------------------------------------- reconciliation


def amount_mismatch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of their line items (NULL-safe).

    ``items_total`` is the sum of ``quantity * unit_price`` over the order's
    distinct lines (lines with a NULL factor add nothing; an order without
    lines has a NULL total). Lines are aggregated per order before the join.
    """
    lines = drop_copies(items, ["order_item_id"]).groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("items_total"), F.count(F.lit(1)).alias("item_lines")
    )
    joined = drop_copies(orders, ["order_id"]).select("order_id", "total_amount").join(lines, "order_id", "left")
    return joined.where(~F.col("total_amount").eqNullSafe(F.col("items_total"))).select(
        "order_id",
        "total_amount",
        "items_total",
        F.coalesce("item_lines", F.lit(0)).alias("item_lines"),
        (F.col("total_amount") - F.col("items_total")).alias("difference"),
    )


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: successful payments against the order total and a payment status.

    A payment counts when its status, trimmed and upper-cased, is SUCCESS.
    Status: ``unknown`` (no order total), ``unpaid`` (no successful
    payment), ``part_paid``, ``paid`` or ``over_paid``.
    """
    ok = drop_copies(payments, ["payment_id"]).where(F.upper(F.trim("status")) == "SUCCESS")
    paid = ok.groupBy("order_id").agg(F.sum("amount").alias("paid_amount"), F.count(F.lit(1)).alias("payments"))
    j = drop_copies(orders, ["order_id"]).select("order_id", "total_amount").join(paid, "order_id", "left")
    status = (
        F.when(F.col("total_amount").isNull(), "unknown")
        .when(F.col("payments").isNull(), "unpaid")
        .when(F.coalesce("paid_amount", F.lit(0)) < F.col("total_amount"), "part_paid")
        .when(F.coalesce("paid_amount", F.lit(0)) == F.col("total_amount"), "paid")
        .otherwise("over_paid")
    )
    return j.select(
        "order_id", "total_amount", "paid_amount", F.coalesce("payments", F.lit(0)).alias("payments"),
        status.alias("payment_status"),
    )


def amount_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_shop(spark, root)
    return amount_mismatch(t["shop_orders"], t["shop_order_items"])


def payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_shop(spark, root)
    return payment_reconciliation(t["shop_orders"], t["shop_payments"])


AMOUNT_MISMATCH_SQL = """
WITH l AS (SELECT order_id, SUM(quantity * unit_price) AS items_total, COUNT(*) AS item_lines
           FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY order_id),
o AS (SELECT DISTINCT order_id, total_amount FROM (SELECT DISTINCT * FROM shop_orders))
SELECT o.order_id, o.total_amount, CAST(l.items_total AS DECIMAL(31, 2)) AS items_total,
       COALESCE(l.item_lines, 0) AS item_lines, CAST(o.total_amount - l.items_total AS DECIMAL(32, 2)) AS difference
FROM o LEFT JOIN l USING (order_id)
WHERE o.total_amount IS DISTINCT FROM l.items_total
"""

PAYMENT_RECONCILIATION_SQL = """
WITH p AS (SELECT order_id, SUM(amount) AS paid_amount, COUNT(*) AS payments
           FROM (SELECT DISTINCT * FROM shop_payments) WHERE upper(trim(status, ' ')) = 'SUCCESS' GROUP BY order_id),
o AS (SELECT order_id, total_amount FROM (SELECT DISTINCT * FROM shop_orders))
SELECT o.order_id, o.total_amount, CAST(p.paid_amount AS DECIMAL(20, 2)) AS paid_amount,
       COALESCE(p.payments, 0) AS payments,
       CASE WHEN o.total_amount IS NULL THEN 'unknown' WHEN p.payments IS NULL THEN 'unpaid'
            WHEN COALESCE(p.paid_amount, 0) < o.total_amount THEN 'part_paid'
            WHEN COALESCE(p.paid_amount, 0) = o.total_amount THEN 'paid' ELSE 'over_paid' END AS payment_status
FROM o LEFT JOIN p USING (order_id)
"""
