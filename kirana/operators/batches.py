"""All-or-nothing order batches, resolved set-wise instead of one batch at a time.

Batches are applied in ascending ``batch_id`` and each sees the tables
left by earlier commits.  The only way one batch affects another is
through keys: an ``order_id`` or ``item_id`` added by an earlier commit
makes a later batch that carries the same key invalid.  So:

1. every rule that does not depend on other batches is checked for all
   batches at once with joins and grouped counts;
2. batches that pass are linked only through shared keys, and a batch
   commits exactly when no earlier batch sharing one of its keys commits.
   That is resolved by iterating a per-key aggregate to a fixpoint: a
   batch commits once every earlier holder of each of its keys is
   rejected, and is rejected as soon as an earlier holder commits.  Each
   round decides at least the smallest undecided batch of every chain,
   and a round is a few shuffles over the key-membership table -- never
   a pass per batch and never a pairing of batches;
3. the next orders and lines tables are the stored rows plus the rows
   the committed batches append, and the next products table is the
   stored one with lowered stock -- all built from the untouched inputs,
   so re-running after a stop cannot apply a batch twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.changes import decrement_stock


def known_keys(rows: DataFrame, col: str, reference: DataFrame, ref_col: str) -> DataFrame:
    """The distinct non-null ``rows.col`` values that exist in ``reference.ref_col``.

    The candidate keys (from the incoming rows) are the small side: the
    reference table is probed with an inner join, which Spark can run as
    a broadcast of the candidates or with a runtime Bloom filter, so the
    large stored table is scanned but never shuffled whole.
    """
    wanted = rows.select(F.col(col).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    stored = reference.select(F.col(ref_col).alias("_key")).where(F.col("_key").isNotNull())
    return stored.join(wanted, "_key", "inner").distinct()


def _flag_known(rows: DataFrame, col: str, reference: DataFrame, ref_col: str, flag: str) -> DataFrame:
    found = known_keys(rows, col, reference, ref_col).withColumn(flag, F.lit(True))
    joined = rows.join(found, rows[col] == found["_key"], "left").drop("_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def intrinsic_violations(batches: DataFrame, lines: DataFrame, purchases: DataFrame,
                         purchase_lines: DataFrame, shoppers: DataFrame, products: DataFrame
                         ) -> tuple[DataFrame, DataFrame]:
    """Order rows and lines annotated with the reasons they break a rule on their own.

    Returns ``(orders, lines)``, each with a ``reasons`` array (empty when
    the row is fine with respect to the stored tables and its own batch).
    """
    o = batches
    dup_o = o.groupBy("batch_id", "order_id").agg(F.count(F.lit(1)).alias("_n_same"))
    o = o.join(dup_o, ["batch_id", "order_id"], "left")
    o = _flag_known(o, "order_id", purchases, "order_id", "_stored")
    o = _flag_known(o, "customer_id", shoppers, "customer_id", "_cust")
    o_reasons = F.array_compact(F.array(
        F.when(F.col("_stored"), F.lit("order_id_already_stored")),
        F.when(F.col("_n_same") > 1, F.lit("order_id_repeated_in_batch")),
        F.when(F.col("customer_id").isNotNull() & ~F.col("_cust"), F.lit("unknown_customer"))))
    orders = o.withColumn("reasons", o_reasons).drop("_n_same", "_stored", "_cust")

    li = lines
    dup_i = li.groupBy("batch_id", "item_id").agg(F.count(F.lit(1)).alias("_n_same"))
    li = li.join(dup_i, ["batch_id", "item_id"], "left")
    li = _flag_known(li, "item_id", purchase_lines, "item_id", "_stored")
    li = _flag_known(li, "product_id", products, "product_id", "_prod")
    own = batches.select(F.col("batch_id").alias("_b"), F.col("order_id").alias("_o")).distinct()
    li = li.join(own, (F.col("batch_id") == F.col("_b")) & (F.col("order_id") == F.col("_o")), "left")
    l_reasons = F.array_compact(F.array(
        F.when(F.col("_stored"), F.lit("item_id_already_stored")),
        F.when(F.col("_n_same") > 1, F.lit("item_id_repeated_in_batch")),
        F.when(F.col("_o").isNull(), F.lit("order_not_in_batch")),
        F.when(F.col("product_id").isNotNull() & ~F.col("_prod"), F.lit("unknown_product"))))
    lines_out = li.withColumn("reasons", l_reasons).drop("_n_same", "_stored", "_b", "_o", "_prod")
    return orders, lines_out


def resolve_batches(orders: DataFrame, lines: DataFrame, checkpoint=lambda df: df) -> DataFrame:
    """Decide every batch: ``batch_id, committed``.

    ``orders`` and ``lines`` carry the intrinsic ``reasons`` arrays.
    ``checkpoint`` cuts the lineage after each round (pass a reliable
    checkpoint in production).  Rounds go on until no batch is undecided,
    and each carries only undecided batches and their keys forward.
    """
    all_batches = (orders.select("batch_id", F.size("reasons").alias("_k"))
                   .unionByName(lines.select("batch_id", F.size("reasons").alias("_k")))
                   .groupBy("batch_id").agg((F.max("_k") == 0).alias("_fine")))
    all_batches = checkpoint(all_batches)
    members = (orders.select(F.lit("o").alias("kind"), F.col("order_id").alias("key"), "batch_id")
               .unionByName(lines.select(F.lit("i").alias("kind"), F.col("item_id").alias("key"),
                                         "batch_id"))
               .where(F.col("key").isNotNull()).distinct())
    undecided = checkpoint(members.join(all_batches.where("_fine"), "batch_id", "left_semi"))
    # A batch without keys depends on no other one.
    committed = checkpoint(all_batches.where("_fine").select("batch_id")
                           .join(undecided, "batch_id", "left_anti"))
    while not undecided.isEmpty():
        first = undecided.groupBy("kind", "key").agg(F.min("batch_id").alias("_first"))
        free = checkpoint(undecided.join(first, ["kind", "key"]).groupBy("batch_id")
                          .agg(F.min(F.col("_first") == F.col("batch_id")).alias("_free"))
                          .where("_free").select("batch_id"))
        committed = checkpoint(committed.unionByName(free))
        taken = undecided.join(free, "batch_id", "left_semi").select("kind", "key").distinct()
        # Whoever shares a key with a committed batch is decided too: it is rejected.
        decided = undecided.join(taken, ["kind", "key"], "left_semi").select("batch_id").distinct()
        undecided = checkpoint(undecided.join(decided, "batch_id", "left_anti"))
    won = committed.withColumn("committed", F.lit(True))
    return (all_batches.join(won, "batch_id", "left")
            .select("batch_id", F.coalesce("committed", F.lit(False)).alias("committed")))


def apply_order_batches(batches: DataFrame, lines: DataFrame, purchases: DataFrame,
                        purchase_lines: DataFrame, shoppers: DataFrame, products: DataFrame,
                        run_date, checkpoint=lambda df: df):
    """Resolve all batches and build the next state of the three tables.

    Returns ``(outcome, added_orders, added_lines, next_products, rejections)``.
    ``outcome`` has ``batch_id, committed, violations, orders_added,
    lines_added``; ``added_orders`` and ``added_lines`` are the rows the
    committed batches append (the next purchases and purchase_lines are
    the stored rows plus these); ``next_products`` has the lowered stock;
    ``rejections`` holds every order row and line of the rejected batches
    with all columns, each with its reasons (none if the row itself is fine).
    """
    orders_r, lines_r = intrinsic_violations(batches, lines, purchases, purchase_lines, shoppers,
                                             products)
    orders_r, lines_r = checkpoint(orders_r), checkpoint(lines_r)
    decided = resolve_batches(orders_r, lines_r, checkpoint)

    # Keys taken by earlier commits make later rows of the same key invalid.
    won_o = (orders_r.join(decided.where("committed"), "batch_id", "left_semi")
             .groupBy("order_id").agg(F.min("batch_id").alias("_first_c")))
    won_i = (lines_r.join(decided.where("committed"), "batch_id", "left_semi")
             .groupBy("item_id").agg(F.min("batch_id").alias("_first_c")))
    o_all = (orders_r.join(won_o, "order_id", "left")
             .withColumn("reasons", F.array_compact(F.array_append(
                 "reasons", F.when(F.col("_first_c") < F.col("batch_id"),
                                   F.lit("order_id_added_by_earlier_batch"))))))
    l_all = (lines_r.join(won_i, "item_id", "left")
             .withColumn("reasons", F.array_compact(F.array_append(
                 "reasons", F.when(F.col("_first_c") < F.col("batch_id"),
                                   F.lit("item_id_added_by_earlier_batch"))))))
    per_o = o_all.groupBy("batch_id").agg(
        F.count_if(F.size("reasons") > 0).alias("_vo"), F.count(F.lit(1)).alias("_no"))
    per_l = l_all.groupBy("batch_id").agg(
        F.count_if(F.size("reasons") > 0).alias("_vl"), F.count(F.lit(1)).alias("_nl"))
    outcome = (decided.join(per_o, "batch_id", "left").join(per_l, "batch_id", "left")
               .select("batch_id", "committed",
                       (F.coalesce("_vo", F.lit(0)) + F.coalesce("_vl", F.lit(0))).cast("bigint")
                       .alias("violations"),
                       F.when(F.col("committed"), F.coalesce("_no", F.lit(0))).otherwise(0)
                       .cast("bigint").alias("orders_added"),
                       F.when(F.col("committed"), F.coalesce("_nl", F.lit(0))).otherwise(0)
                       .cast("bigint").alias("lines_added")))

    committed = decided.where("committed").select("batch_id")
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    new_orders = (batches.join(committed, "batch_id", "left_semi")
                  .select("order_id", "customer_id",
                          F.coalesce(F.col("order_date"), F.lit(run_date)).alias("order_date"),
                          "status", "total_amount"))
    new_lines = (lines.join(committed, "batch_id", "left_semi")
                 .select("item_id", "order_id", "product_id", "quantity", "discount_pct"))
    next_products = decrement_stock(products, new_lines)
    rejected = decided.where(~F.col("committed")).select("batch_id")
    rejections = (o_all.drop("_first_c").withColumn("row_kind", F.lit("order"))
                  .unionByName(l_all.drop("_first_c").withColumn("row_kind", F.lit("line")),
                               allowMissingColumns=True)
                  .join(rejected, "batch_id", "left_semi"))
    return outcome, new_orders, new_lines, next_products, rejections
