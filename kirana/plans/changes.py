"""Table changes and loads: each job writes new table versions and reads them back.

Every write goes to a fresh folder under the shared checkpoint folder
(``spark.checkpoint.dir``), never over the table being read, so a
failed or repeated run leaves earlier versions intact.  The returned
DataFrame is the written result read back from storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.operators import changes as chg
from kirana.operators import quality as q
from kirana.operators.batches import apply_order_batches
from kirana.operators.common import previous_in_key
from kirana.operators.quantiles import exact_quantiles
from kirana.session import checkpoint_root, fresh_dir
from kirana.sources import layouts
from kirana.sources.sql import sql_query as _sql_query
from kirana.sources.tables import (KEYS, SCHEMAS, SHOP_TABLES, commit_paths, committed_paths, paths_in_force,
                                   read_table)


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _write_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return it read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- column changes

def add_column(spark: SparkSession, data_dir: str, name: str = "delivered_on",
               dtype: str = "DATE") -> DataFrame:
    """Add a nullable column to the orders table; stored rows read NULL.

    The stored rows are written to a table of their own, which is then
    widened with ``ALTER TABLE ... ADD COLUMNS``: files written before the
    change read NULL for the new column, and the source stays as it is.  A
    name that already exists is rejected before anything is written.
    """
    purchases = _t(spark, data_dir, "purchases")
    chg.add_column(purchases.limit(0), name, dtype.lower())
    location = fresh_dir(spark, "purchases_widened")
    purchases.write.parquet(location)
    table = f"purchases_{uuid.uuid4().hex[:10]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in purchases.schema.fields)
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{name}` {dtype})")
    return spark.table(table)


ADD_COLUMN_SQL = "SELECT *, CAST(NULL AS DATE) AS delivered_on FROM purchases"


def add_column_default(spark: SparkSession, data_dir: str, default: float = 0) -> DataFrame:
    """Order lines stored before the discount column existed get its default."""
    lines = _t(spark, data_dir, "purchase_lines")
    return chg.add_column_default(lines, "discount_pct", "double", default)


ADD_COLUMN_DEFAULT_SQL = """
SELECT item_id, order_id, product_id, quantity, COALESCE(discount_pct, 0) AS discount_pct
FROM purchase_lines
"""


def update_where(spark: SparkSession, data_dir: str, status: str = "Pending",
                 before: str = "2026-11-01", new_status: str = "Cancelled",
                 new_amount: float = 0) -> DataFrame:
    """Cancel old pending orders: one update whose assignments all read the old row.

    The updated table is written to a fresh location and read back.
    """
    o = _t(spark, data_dir, "purchases")
    cond = (F.col("status") == F.lit(status)) & (F.col("order_date") < F.lit(_dt.date.fromisoformat(before)))
    updated = chg.update_where(o, cond, {"status": F.lit(new_status), "total_amount": F.lit(new_amount)})
    return _write_read(updated, fresh_dir(spark, "purchases_updated"))


UPDATE_WHERE_SQL = """
SELECT order_id, customer_id, order_date,
       CASE WHEN status = 'Pending' AND order_date < DATE '2026-11-01' THEN 'Cancelled' ELSE status END AS status,
       CASE WHEN status = 'Pending' AND order_date < DATE '2026-11-01' THEN 0 ELSE total_amount END AS total_amount
FROM purchases
"""


# ---------------------------------------------------------------- change logs

def _merge_log(spark, data_dir, target_name, log_name, key, cols, out_name):
    target = _t(spark, data_dir, target_name)
    log = _t(spark, data_dir, log_name)
    keys = target.select(key)
    base = fresh_dir(spark, out_name)
    log.join(keys, key, "left_anti").write.parquet(f"{base}/unknown_{key}")
    known = log.join(keys, key, "left_semi")
    merged = chg.merge_latest(target, known, key, cols)
    return _write_read(merged, f"{base}/table")


def merge_shopper_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer change log: per column the newest non-null change wins.

    Updates naming unknown customers are set aside in their own folder.
    """
    return _merge_log(spark, data_dir, "shoppers", "shopper_updates", "customer_id",
                      ["join_date", "state", "city"], "shoppers_merged")


def shopper_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer in the change log: how merging treats their logged changes.

    Counts deliveries, distinct changes and redelivered copies, and splits
    the distinct changes into applied (newest for some column), superseded
    (late or overtaken: every value beaten by a newer change) and set aside
    (unknown customer), exactly as ``merge_shopper_updates`` merges them.
    """
    return chg.change_log_audit(_t(spark, data_dir, "shoppers"),
                                _t(spark, data_dir, "shopper_updates"), "customer_id",
                                ["join_date", "state", "city"])


def order_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order in the change log: how merging treats its logged status and amount changes.

    The same split as ``shopper_change_audit`` -- deliveries, distinct
    changes, redelivered copies, and changes applied, superseded or set
    aside -- as ``merge_order_updates`` merges them.
    """
    return chg.change_log_audit(_t(spark, data_dir, "purchases"),
                                _t(spark, data_dir, "order_updates"), "order_id",
                                ["status", "total_amount"])


def _winner_sql(log: str, key: str, col: str) -> str:
    return f"""SELECT {key}, update_id FROM (
      SELECT {key}, update_id, ROW_NUMBER() OVER (PARTITION BY {key}
             ORDER BY updated_at DESC, update_id DESC) AS rn FROM {log} WHERE {col} IS NOT NULL)
    WHERE rn = 1"""


def _change_audit_sql(target: str, log: str, key: str, cols: list[str]) -> str:
    winners = "\n        UNION ".join(_winner_sql(log, key, c) for c in cols)
    return f"""
WITH d AS (SELECT {key}, COUNT(*) AS deliveries, COUNT(DISTINCT update_id) AS changes
           FROM {log} GROUP BY {key}),
win AS ({winners}),
a AS (SELECT {key}, COUNT(DISTINCT update_id) AS won FROM win GROUP BY {key}),
k AS (SELECT DISTINCT {key} FROM {target})
SELECT d.{key}, k.{key} IS NOT NULL AS known, d.deliveries, d.changes,
       d.deliveries - d.changes AS repeated,
       CASE WHEN k.{key} IS NOT NULL THEN COALESCE(a.won, 0) ELSE 0 END AS applied,
       CASE WHEN k.{key} IS NOT NULL THEN d.changes - COALESCE(a.won, 0) ELSE 0 END AS superseded,
       CASE WHEN k.{key} IS NULL THEN d.changes ELSE 0 END AS set_aside
FROM d LEFT JOIN k ON d.{key} = k.{key} LEFT JOIN a ON d.{key} = a.{key}
"""


SHOPPER_CHANGE_AUDIT_SQL = _change_audit_sql("shoppers", "shopper_updates", "customer_id",
                                             ["join_date", "state", "city"])
ORDER_CHANGE_AUDIT_SQL = _change_audit_sql("purchases", "order_updates", "order_id",
                                           ["status", "total_amount"])


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per move between two statuses in the order change log: how often and how fast.

    The log of known orders is read in time order per order (``updated_at``,
    then ``update_id``), redelivered copies removed and rows without a
    status skipped (they leave the status unchanged).  Statuses are compared
    trimmed and in lower case.  Each change from one status to a different
    one is a move; per ``(from_status, to_status)`` the job reports moves,
    orders that made the move, and the exact median and mean hours between
    the two updates.  The previous update of an order is found with the
    range-sorted, position-joined lookup, so an order with a huge log is
    spread over many tasks, and the median goes through the range-partitioned
    quantile operator.
    """
    log = (_t(spark, data_dir, "order_updates").distinct()
           .join(_t(spark, data_dir, "purchases").select("order_id"), "order_id", "left_semi")
           .select("order_id", "update_id", "updated_at",
                   F.lower(F.trim(F.col("status"))).alias("status"))
           .where(F.col("status").isNotNull()))
    paired = previous_in_key(log, ["order_id"], [F.asc("updated_at"), F.asc("update_id")],
                             ["status", "updated_at"])
    hours = ((F.unix_micros("updated_at") - F.unix_micros("previous_updated_at")) / 3.6e9)
    moves = (paired.where(F.col("previous_status").isNotNull()
                          & (F.col("previous_status") != F.col("status")))
             .select(F.col("previous_status").alias("from_status"),
                     F.col("status").alias("to_status"), "order_id", hours.alias("hours")))
    checkpoint_root(spark)
    moves = moves.checkpoint(eager=True)
    counts = moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("order_id").alias("orders"),
        F.avg("hours").alias("mean_hours"))
    medians = exact_quantiles(moves, "hours", ["from_status", "to_status"], [0.5],
                              ["median_hours"]).drop("n")
    return counts.join(medians, ["from_status", "to_status"], "left").select(
        "from_status", "to_status", "moves", "orders", "median_hours", "mean_hours")


ORDER_STATUS_TRANSITIONS_SQL = """
WITH l AS (SELECT DISTINCT u.* FROM order_updates u
           WHERE u.order_id IN (SELECT order_id FROM purchases)),
s AS (SELECT order_id, update_id, updated_at, lower(trim(status)) AS status FROM l
      WHERE status IS NOT NULL),
p AS (SELECT *, LAG(status) OVER w AS previous_status, LAG(updated_at) OVER w AS previous_updated_at
      FROM s WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, update_id)),
m AS (SELECT previous_status AS from_status, status AS to_status, order_id,
             (epoch_us(updated_at) - epoch_us(previous_updated_at)) / 3.6e9 AS hours
      FROM p WHERE previous_status IS NOT NULL AND previous_status <> status)
SELECT from_status, to_status, COUNT(*) AS moves, COUNT(DISTINCT order_id) AS orders,
       quantile_cont(hours, 0.5) AS median_hours, AVG(hours) AS mean_hours
FROM m GROUP BY from_status, to_status
"""


def _latest_sql(table: str, log: str, key: str, col: str) -> str:
    return f"""(SELECT u.{col} FROM {log} u WHERE u.{key} = t.{key} AND u.{col} IS NOT NULL
                ORDER BY u.updated_at DESC, u.update_id DESC LIMIT 1)"""


MERGE_SHOPPER_UPDATES_SQL = f"""
SELECT t.customer_id, t.customer_name, t.email,
       COALESCE({_latest_sql('shoppers', 'shopper_updates', 'customer_id', 'city')}, t.city) AS city,
       COALESCE({_latest_sql('shoppers', 'shopper_updates', 'customer_id', 'join_date')}, t.join_date) AS join_date,
       COALESCE({_latest_sql('shoppers', 'shopper_updates', 'customer_id', 'state')}, t.state) AS state
FROM shoppers t
"""


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order change log: newest non-null status and amount per order win."""
    return _merge_log(spark, data_dir, "purchases", "order_updates", "order_id",
                      ["status", "total_amount"], "purchases_merged")


MERGE_ORDER_UPDATES_SQL = f"""
SELECT t.order_id, t.customer_id, t.order_date,
       COALESCE({_latest_sql('purchases', 'order_updates', 'order_id', 'status')}, t.status) AS status,
       COALESCE({_latest_sql('purchases', 'order_updates', 'order_id', 'total_amount')}, t.total_amount)
         AS total_amount
FROM purchases t
"""


# ---------------------------------------------------------------- loads and audits

#: Columns that must not be NULL for a row to load, per table.
REQUIRED = {"shoppers": ["customer_name"], "products": ["product_name"]}
#: The keep-first order among incoming rows that share a key, per table.
TIE_BREAK = {"purchase_lines": ["order_id", "product_id", "quantity", "discount_pct"]}


def load_tables(spark: SparkSession, data_dir: str, database: str, location: str,
                tables=SHOP_TABLES) -> DataFrame:
    """Create typed tables if absent and load them idempotently; report row counts.

    Rows with a NULL key or a NULL required value are skipped, one row is
    kept per key (exact copies are one row; differing copies keep the
    first under the table's tie-break), and keys already stored win --
    so loading the same input again adds nothing.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    counts = []
    for name in tables:
        schema = SCHEMAS[name]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet")
        target = spark.table(f"{database}.{name}")
        incoming = _t(spark, data_dir, name)
        key = KEYS[name]
        order = TIE_BREAK.get(name, [c for c in incoming.columns if c != key])
        add = chg.insert_or_ignore(target, incoming, key, order, REQUIRED.get(name, ()))
        # Materialize the rows to add before appending to the table they were checked against.
        staged = add.checkpoint(eager=True)
        staged.write.insertInto(f"{database}.{name}")
        spark.catalog.refreshTable(f"{database}.{name}")
        counts.append((name, f"{database}.{name}"))
    parts = [spark.table(t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n, t in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_shop_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Create the four shop tables if absent and load them idempotently."""
    checkpoint_root(spark)
    database = database or f"shop_{uuid.uuid4().hex[:10]}"
    location = fresh_dir(spark, database)
    return load_tables(spark, data_dir, database, location)


LOAD_SHOP_TABLES_SQL = """
SELECT 'shoppers' AS table_name, COUNT(DISTINCT customer_id) AS row_count FROM shoppers
  WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
UNION ALL SELECT 'products', COUNT(DISTINCT product_id) FROM products
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL
UNION ALL SELECT 'purchases', COUNT(DISTINCT order_id) FROM purchases WHERE order_id IS NOT NULL
UNION ALL SELECT 'purchase_lines', COUNT(DISTINCT item_id) FROM purchase_lines WHERE item_id IS NOT NULL
"""


def shop_violations(shoppers: DataFrame, products: DataFrame, purchases: DataFrame,
                    lines: DataFrame) -> DataFrame:
    """Every breach of the shop's rules: ``table_name, rule, key_value, rows``."""
    parts = [
        q.primary_key_rows("shoppers", shoppers, "customer_id"),
        q.primary_key_rows("products", products, "product_id"),
        q.primary_key_rows("purchases", purchases, "order_id"),
        q.primary_key_rows("purchase_lines", lines, "item_id"),
        q.violation_rows("shoppers", "not_null", q.check_not_null(shoppers, ["customer_name"]),
                         "customer_id"),
        q.violation_rows("products", "not_null", q.check_not_null(products, ["product_name"]),
                         "product_id"),
        q.violation_rows("shoppers", "unique_email", q.check_unique(shoppers, ["email"]), "customer_id"),
        q.violation_rows("products", "price_check",
                         q.check_expression(products, F.col("price") >= 0), "product_id"),
        q.violation_rows("purchases", "fk_customer",
                         q.check_foreign_key(purchases, "customer_id", shoppers, "customer_id"),
                         "order_id"),
        q.violation_rows("purchase_lines", "fk_order",
                         q.check_foreign_key(lines, "order_id", purchases, "order_id"), "item_id"),
        q.violation_rows("purchase_lines", "fk_product",
                         q.check_foreign_key(lines, "product_id", products, "product_id"), "item_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_shop_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit keys, required values, unique emails, prices and foreign keys.

    The report is written as a table and returned read back.
    """
    s, p, o, li = (_t(spark, data_dir, n) for n in SHOP_TABLES)
    return _write_read(shop_violations(s, p, o, li), fresh_dir(spark, "constraint_report"))


AUDIT_SHOP_CONSTRAINTS_SQL = """
SELECT 'shoppers' AS table_name, 'primary_key' AS rule, customer_id AS key_value, COUNT(*) AS rows
  FROM shoppers GROUP BY customer_id HAVING COUNT(*) > 1 OR customer_id IS NULL
UNION ALL SELECT 'products', 'primary_key', product_id, COUNT(*) FROM products
  GROUP BY product_id HAVING COUNT(*) > 1 OR product_id IS NULL
UNION ALL SELECT 'purchases', 'primary_key', order_id, COUNT(*) FROM purchases
  GROUP BY order_id HAVING COUNT(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'purchase_lines', 'primary_key', item_id, COUNT(*) FROM purchase_lines
  GROUP BY item_id HAVING COUNT(*) > 1 OR item_id IS NULL
UNION ALL SELECT 'shoppers', 'not_null', customer_id, COUNT(*) FROM shoppers
  WHERE customer_name IS NULL GROUP BY customer_id
UNION ALL SELECT 'products', 'not_null', product_id, COUNT(*) FROM products
  WHERE product_name IS NULL GROUP BY product_id
UNION ALL SELECT 'shoppers', 'unique_email', customer_id, COUNT(*) FROM shoppers
  WHERE email IN (SELECT email FROM shoppers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
  GROUP BY customer_id
UNION ALL SELECT 'products', 'price_check', product_id, COUNT(*) FROM products
  WHERE price < 0 GROUP BY product_id
UNION ALL SELECT 'purchases', 'fk_customer', order_id, COUNT(*) FROM purchases o
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_id = o.customer_id)
  GROUP BY order_id
UNION ALL SELECT 'purchase_lines', 'fk_order', item_id, COUNT(*) FROM purchase_lines li
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchases o WHERE o.order_id = li.order_id)
  GROUP BY item_id
UNION ALL SELECT 'purchase_lines', 'fk_product', item_id, COUNT(*) FROM purchase_lines li
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = li.product_id)
  GROUP BY item_id
"""


# ---------------------------------------------------------------- submissions and batches

def submission_outcomes(products: DataFrame, subs: DataFrame) -> DataFrame:
    """Outcome of inserting each submission in ``submission_id`` order, set-wise.

    A submission's only dependence on earlier ones is its key: it is a
    duplicate once an earlier submission with the same product id was
    accepted.  Per product id the first submission that passes the name
    and price rules is accepted; that is one grouped ``min`` instead of a
    sequential pass.
    """
    stored = products.select(F.col("product_id").alias("_sp")).where(F.col("_sp").isNotNull()).distinct()
    ok_alone = F.col("product_name").isNotNull() & F.coalesce(F.col("price") >= 0, F.lit(True))
    s = subs.join(stored, F.col("product_id") == F.col("_sp"), "left")
    first_ok = (s.where(F.col("product_id").isNotNull() & F.col("_sp").isNull() & ok_alone)
                .groupBy("product_id").agg(F.min("submission_id").alias("_first_ok")))
    s = s.join(first_ok, "product_id", "left")
    reason = (F.when(F.col("product_id").isNull(), F.lit("missing_key"))
              .when(F.col("_sp").isNotNull(), F.lit("duplicate_key"))
              .when(F.col("_first_ok") < F.col("submission_id"), F.lit("duplicate_key"))
              .when(F.col("product_name").isNull(), F.lit("missing_name"))
              .when(F.col("price") < 0, F.lit("negative_price")))
    return s.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def load_product_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert submissions one statement at a time under key, name and price rules.

    Accepted rows are appended to a new products version; rejected ones
    go to a quarantine table with their reason.  Returns one outcome row
    per submission, read back from storage.
    """
    products = _t(spark, data_dir, "products")
    subs = _t(spark, data_dir, "product_submissions")
    out = submission_outcomes(products, subs)
    out = out.checkpoint(eager=True)
    base = fresh_dir(spark, "product_submissions")
    accepted = out.where("accepted").select(*products.columns)
    products.unionByName(accepted).write.parquet(f"{base}/products")
    out.where(~F.col("accepted")).select(*subs.columns, "reason").write.parquet(f"{base}/quarantine")
    result = out.select("submission_id", "product_id", "accepted", "reason")
    return _write_read(result, f"{base}/outcome")


#: Each submission with the reason it is rejected (NULL when accepted), as DuckDB CTEs ending in ``r``.
_SUBMISSION_REASONS_SQL = """
WITH s AS (SELECT s.*, p.product_id IS NOT NULL AS stored FROM product_submissions s
           LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON s.product_id = p.product_id),
f AS (SELECT product_id, MIN(submission_id) AS first_ok FROM s
      WHERE product_id IS NOT NULL AND NOT stored AND product_name IS NOT NULL
        AND COALESCE(price >= 0, TRUE) GROUP BY product_id),
r AS (SELECT s.submission_id, s.product_id, s.submitted_at,
             CASE WHEN s.product_id IS NULL THEN 'missing_key'
                  WHEN stored THEN 'duplicate_key'
                  WHEN f.first_ok < s.submission_id THEN 'duplicate_key'
                  WHEN s.product_name IS NULL THEN 'missing_name'
                  WHEN s.price < 0 THEN 'negative_price' END AS reason
      FROM s LEFT JOIN f ON s.product_id = f.product_id)
"""

LOAD_PRODUCT_SUBMISSIONS_SQL = _SUBMISSION_REASONS_SQL + """
SELECT submission_id, product_id, reason IS NULL AS accepted, reason FROM r
"""


def submission_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission day (UTC) and outcome: submissions and their share of the day.

    The outcome is ``accepted`` or the rule that rejects the submission
    (missing or already used key, missing name, negative price), decided
    exactly as ``load_product_submissions`` decides it, without writing
    anything.  One grouped count; the day totals are a window over its
    rows (at most one per outcome of a day), so the submissions are read once.
    """
    out = submission_outcomes(_t(spark, data_dir, "products"),
                              _t(spark, data_dir, "product_submissions"))
    per = out.groupBy(F.to_date("submitted_at").alias("day"),
                      F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("submissions"))
    day_total = F.sum("submissions").over(Window.partitionBy("day"))
    return per.select("day", "outcome", "submissions",
                      (F.col("submissions") / day_total).alias("share_of_day"))


SUBMISSION_OUTCOME_SUMMARY_SQL = _SUBMISSION_REASONS_SQL + """
SELECT CAST(submitted_at AS DATE) AS day, COALESCE(reason, 'accepted') AS outcome, COUNT(*) AS submissions,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY CAST(submitted_at AS DATE)) AS share_of_day
FROM r GROUP BY CAST(submitted_at AS DATE), COALESCE(reason, 'accepted')
"""


def commit_order_batches(spark: SparkSession, data_dir: str, run_date: str = "2027-01-09",
                         run_dir: str | None = None) -> DataFrame:
    """Apply incoming order batches in batch order, each all or nothing.

    Decisions are computed for all batches at once (see
    ``kirana.operators.batches``).  The outcome, the rejected rows with
    their reasons and the new table versions are written to new folders:
    purchases and purchase_lines only grow, so their new version is the
    stored files plus a folder of the appended rows (no rewrite of the
    large tables); products, whose stock changes, is written whole.  A
    commit manifest naming every folder is written last, and every job
    takes ``run_dir`` as its data folder from then on.  Re-running with the
    same ``run_dir`` returns the committed outcome, or after a stop
    rebuilds everything from the untouched inputs into new folders, so no
    batch is applied twice, none is skipped and nothing is deleted.
    Returns the per-batch outcome.
    """
    run_dir = run_dir or fresh_dir(spark, "order_batches")
    if committed_paths(spark, run_dir, "outcome"):
        return _committed_outcome(spark, run_dir)

    def cp(df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True)

    outcome, added_orders, added_lines, products, rejections = apply_order_batches(
        _t(spark, data_dir, "order_batches"), _t(spark, data_dir, "batch_lines"),
        _t(spark, data_dir, "purchases"), _t(spark, data_dir, "purchase_lines"),
        _t(spark, data_dir, "shoppers"), _t(spark, data_dir, "products"), run_date, cp)
    # Every attempt writes into new folders; the manifest, written last,
    # names the folders of the attempt that completed.
    attempt = uuid.uuid4().hex[:8]
    stored = paths_in_force(spark, data_dir)
    tables = stored | {
        "outcome": [f"{run_dir}/outcome-{attempt}"],
        "rejections": [f"{run_dir}/rejections-{attempt}"],
        "purchases": [*stored["purchases"], f"{run_dir}/purchases-added-{attempt}"],
        "purchase_lines": [*stored["purchase_lines"],
                           f"{run_dir}/purchase_lines-added-{attempt}"],
        "products": [f"{run_dir}/products-{attempt}"],
    }
    outcome.write.parquet(tables["outcome"][0])
    rejections.write.parquet(tables["rejections"][0])
    added_orders.write.parquet(tables["purchases"][-1])
    added_lines.write.parquet(tables["purchase_lines"][-1])
    products.write.parquet(tables["products"][0])
    commit_paths(spark, run_dir, attempt, tables)
    return _committed_outcome(spark, run_dir)


def _committed_outcome(spark: SparkSession, run_dir: str) -> DataFrame:
    return spark.read.parquet(*committed_paths(spark, run_dir, "outcome"))


# ---------------------------------------------------------------- layouts and SQL

def layout_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers written one partition per city, read back."""
    path = fresh_dir(spark, "shoppers_by_city")
    layouts.write_partitioned(_t(spark, data_dir, "shoppers"), path, "city")
    return layouts.read_partitioned(spark, path, SCHEMAS["shoppers"], "city")


def layout_bucketed(spark: SparkSession, data_dir: str, buckets: int | None = None,
                    names: tuple[str, str] | None = None) -> DataFrame:
    """Orders saved as a table bucketed and sorted by customer, read back.

    Customers are saved the same way, so a join of the two tables on
    ``customer_id`` needs no shuffle of either side.  The bucket count
    defaults to the session's shuffle partitions, the parallelism joins
    of these tables will use.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tag = uuid.uuid4().hex[:10]
    orders_t, customers_t = names or (f"purchases_b{tag}", f"shoppers_b{tag}")
    base = fresh_dir(spark, "bucketed")
    layouts.write_bucketed(_t(spark, data_dir, "purchases"), orders_t, "customer_id",
                           buckets, f"{base}/purchases")
    layouts.write_bucketed(_t(spark, data_dir, "shoppers"), customers_t, "customer_id",
                           buckets, f"{base}/shoppers")
    return spark.table(orders_t)


def layout_date_sorted(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Orders written as date-range files sorted by order date, read back.

    Without ``files`` the number of date ranges follows the shuffle partitions.
    """
    path = fresh_dir(spark, "purchases_by_date")
    layouts.write_date_sorted(_t(spark, data_dir, "purchases"), path, "order_date", files,
                              tiebreak="order_id")
    return spark.read.schema(SCHEMAS["purchases"]).parquet(path)


LAYOUT_PARTITIONED_SQL = "SELECT * FROM shoppers"
LAYOUT_BUCKETED_SQL = "SELECT * FROM purchases"
LAYOUT_DATE_SORTED_SQL = "SELECT * FROM purchases"

#: The statement the registered SQL job runs: orders and revenue per status since a date.
SAMPLE_SQL = """
SELECT o.status, COUNT(*) AS orders, COUNT(DISTINCT o.customer_id) AS customers
FROM purchases o JOIN shoppers c ON o.customer_id = c.customer_id
WHERE o.order_date >= :since
GROUP BY o.status
"""


def sql_query(spark: SparkSession, data_dir: str, sql: str = SAMPLE_SQL,
              args: dict | None = None) -> DataFrame:
    """Run caller SQL with bound parameters over the shop tables registered by name."""
    return _sql_query(spark, data_dir, sql, args or {"since": _dt.date(2026, 1, 1)})


SQL_QUERY_SQL = SAMPLE_SQL.replace(":since", "DATE '2026-01-01'")
