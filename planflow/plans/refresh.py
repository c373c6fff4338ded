"""Stored net-receipt results, brought up to date after new exports.

Beside the results stands a digest of every plan's prepared rows.  A refresh prepares the exports, compares the digests
and computes net receipt only for the plans whose rows differ; the results of all others are carried over as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planflow.operators.prepare import PREPARED_COLUMNS
from planflow.plans.flow import PlanFlow
from planflow.sinks.snapshots import Snapshots

RECEIPTS, DIGESTS = "receipts", "plans"
DIGEST = ("n_prepared", "hash_sum", "hash_xor", "basis")


def _row_hash(columns: list[str] | tuple[str, ...], seed: int) -> Column:
    """64-bit hash of a row.  Nulls are hashed as such: a value that moves to an empty column changes the hash."""
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def _basis(flow: PlanFlow) -> DataFrame:
    """One hash of the product attributes and the calendar, on which all plans depend."""
    sides = (flow.product_info, flow.tables.fiscal_days)
    hashes = [side.select(_row_hash(side.columns, 0).cast("decimal(38,0)").alias("h")) for side in sides]
    return reduce(DataFrame.union, hashes).agg(F.sum("h").alias("basis"))


def plan_digests(flow: PlanFlow) -> DataFrame:
    """``plan_id`` and the digest of every plan with exported rows; plans that differ in any prepared row differ in it."""
    rows = flow.prepared.select("plan_id", *[_row_hash(PREPARED_COLUMNS, seed).alias(f"h{seed}") for seed in (1, 2)])
    digests = rows.groupBy("plan_id").agg(
        F.count("*").alias("n_prepared"), F.sum(F.col("h1").cast("decimal(38,0)")).alias("hash_sum"),
        F.bit_xor("h2").alias("hash_xor"))
    delivered = flow.plan_rows.select("plan_id").distinct()
    basis = F.broadcast(_basis(flow))  # one row
    return delivered.join(digests, "plan_id", "left").crossJoin(basis)


def _sums(receipts: DataFrame, n: str, total: str) -> DataFrame:
    return receipts.groupBy("plan_id").agg(F.count("*").alias(n), F.sum("receipt_eq").alias(total))


def refresh_net_receipt(flow: PlanFlow, path: str) -> DataFrame:
    """Bring the results stored at ``path`` up to date with the exports of ``flow``; one row per plan says what happened.

    ``action`` is ``new`` for a plan that the stored results do not know, ``changed`` if its prepared rows (or the product
    attributes or calendar) differ from those it was computed from, else ``unchanged``.  ``n_rows_before``, ``n_rows``,
    ``receipt_before`` and ``receipt`` count the plan's results and sum up their receipts, before and now.  Stored results
    of plans without exports go.  If nothing differs, nothing is written.
    """
    store = Snapshots(flow.spark, path, (RECEIPTS, DIGESTS))
    digests = flow.cut(plan_digests(flow), "digests")
    before = store.read()
    known = before[DIGESTS] if before else digests.limit(0)
    same = reduce(Column.__and__, [F.col(f"now.{c}").eqNullSafe(F.col(f"old.{c}")) for c in DIGEST])
    compared = flow.cut(digests.alias("now").join(known.alias("old"), F.col("now.plan_id") == F.col("old.plan_id"), "full").select(
        F.coalesce("now.plan_id", "old.plan_id").alias("plan_id"),
        F.when(F.col("now.plan_id").isNull(), "gone").when(F.col("old.plan_id").isNull(), "new")
        .when(same, "unchanged").otherwise("changed").alias("action")), "compared")
    after = before
    if before is None or not compared.where("action <> 'unchanged'").isEmpty():
        again = compared.where("action in ('new', 'changed')")
        partial = PlanFlow(flow.spark, flow.tables_dir, flow.config, prepared=flow.prepared.join(again, "plan_id", "left_semi"))
        receipts = partial.write_net_receipt()
        if before:
            kept = before[RECEIPTS].join(compared.where("action = 'unchanged'"), "plan_id", "left_semi")
            receipts = kept.unionByName(receipts)
        after = store.write({RECEIPTS: receipts, DIGESTS: digests})
        partial.release()
    old = _sums(before[RECEIPTS] if before else after[RECEIPTS].limit(0), "n_rows_before", "receipt_before")
    found = compared.where("action <> 'gone'").join(old, "plan_id", "left").join(
        _sums(after[RECEIPTS], "n_rows", "receipt"), "plan_id", "left").na.fill(0)
    return found.select("plan_id", "action", "n_rows_before", "n_rows", "receipt_before", "receipt")


def stored_net_receipt(flow: PlanFlow, path: str) -> DataFrame | None:
    """The results stored at ``path``; None before the first refresh."""
    tables = Snapshots(flow.spark, path, (RECEIPTS, DIGESTS)).read()
    return tables and tables[RECEIPTS]
