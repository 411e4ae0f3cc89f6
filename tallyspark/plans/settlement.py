"""Daily settlement of campus spending, payouts to merchants and reconciliation.

Flow: three filtered fact scans (points ledger, point orders, coupon events joined
to coupons) are aggregated per calendar day with partial aggregation, aligned on a
generated date spine, zero-filled and stored once per day.  The due amount is then
split between payees, compared with the payouts recorded by the payment side and
written as a report bundle or a delimited export.

Only the per-day aggregates and the coupon join shuffle fact rows; everything after
them has one row per day (or per day and payee), so the tail of the plan is tiny
whatever the size of the ledgers.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import SPAN_END, SPAN_START, date_between, date_spine, day_range, in_days, ntz
from tallyspark.functions.json import single_object
from tallyspark.functions.money import YUAN, cents_to_yuan, net_spend_yuan, yuan_sum
from tallyspark.session import default_store
from tallyspark.sources.files import write_delimited
from tallyspark.sources.sinks import append_once, write_report_bundle
from tallyspark.sources.tables import read_table

# Account of the platform itself; its activity is not customer spending.
HOUSE_ACCOUNT = "19990000001"
# Ledger labels of points spent at the smart campus.
CAMPUS_LABEL = "smart campus"
SPEND_PREFIX = "deduct"
# Order codes: specific_type 4 is a campus purchase, type 2 a spend.
CAMPUS_PURCHASE = 4
SPEND = 2
# Coupon event type 2 is a use; scope 'school' marks campus coupons.
COUPON_USE = 2
CAMPUS_SCOPE = "school"
# Payout statuses that mean the money has been handled.
PAID_STATUSES = ("success", "no_need")
# Default payee shares of each day's due amount.
DEFAULT_SHARES = {"payee_a": Decimal("0.8"), "payee_b": Decimal("0.2")}
# Audit time stamped on stored rows unless the caller gives one.
DEFAULT_AS_OF = "2025-01-01 00:00:00"

SETTLEMENT_COLUMNS = [
    "date", "consumption_number", "consumption_amount", "top_up_amount", "deduction_amount",
    "elimination_amount", "created_date", "modify_date",
]


def _excluded(col: str, excluded: str | None):
    c = F.col(col)
    return c.isNotNull() if excluded is None else c.isNotNull() & (c != F.lit(excluded))


# ---------------------------------------------------------------- daily facts


def point_spend_by_day(points: DataFrame, start=SPAN_START, end=SPAN_END, excluded=HOUSE_ACCOUNT,
                       label=CAMPUS_LABEL, prefix=SPEND_PREFIX) -> DataFrame:
    """Points spent at the campus per day: ``abs(sum(change)) / 100`` over spend rows.

    Labels are compared exactly; refunds (positive change) net off inside the sum.
    """
    rows = points.filter(
        (F.col("type") == SPEND)
        & (F.col("long_describe") == F.lit(label))
        & F.col("short_describe").startswith(prefix)
        & _excluded("login_id", excluded)
        & in_days("create_date", start, end)
    )
    return rows.groupBy(F.to_date("create_date").alias("day")).agg(
        net_spend_yuan(F.col("change")).alias("points_spent")
    )


def campus_orders(orders: DataFrame, start=SPAN_START, end=SPAN_END, excluded=HOUSE_ACCOUNT) -> DataFrame:
    """Campus purchase orders of a range of days, without the excluded payer and rows that name none."""
    return orders.filter(
        (F.col("specific_type") == CAMPUS_PURCHASE)
        & (F.col("type") == SPEND)
        & _excluded("flow_number", excluded)
        & in_days("created_date", start, end)
    )


def order_summary_by_day(orders: DataFrame, start=SPAN_START, end=SPAN_END, excluded=HOUSE_ACCOUNT) -> DataFrame:
    """Campus purchase orders per day: count and ``abs(sum(point)) / 100``."""
    return campus_orders(orders, start, end, excluded).groupBy(F.to_date("created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("order_count"),
        net_spend_yuan(F.col("point")).alias("order_amount"),
    )


def coupon_facts_by_day(detail: DataFrame, coupons: DataFrame, start=SPAN_START, end=SPAN_END,
                        excluded=HOUSE_ACCOUNT) -> DataFrame:
    """All coupon figures of a day from one join of coupon uses to campus coupons.

    * ``coupon_deduction``: sum of ``reduce_amount`` over every use (no account exclusion);
    * ``rate_discount``: ``sum((10 - rate) / 10 * order_amount)`` over rate coupons;
    * ``capped_voucher``: sum of the face value capped at the order amount over vouchers.

    The ``*_rows`` columns count qualifying rows so callers keep only days that have any.
    The coupon side is filtered to campus coupons and three columns before the join;
    adaptive execution broadcasts it when its runtime size is small and keeps a
    sort-merge join otherwise.
    """
    uses = detail.filter((F.col("type") == COUPON_USE) & in_days("create_time", start, end)).select(
        "user_discount_id", "login_id", "create_time", "discriminator", "order_amount", "reduce_amount"
    )
    campus = coupons.filter(F.col("scope") == CAMPUS_SCOPE).select(
        F.col("id").alias("user_discount_id"), "discount_name", "deductible_amount"
    )
    rows = uses.join(campus, "user_discount_id", "inner")
    customer = F.col("login_id") != F.lit(excluded) if excluded is not None else F.col("login_id").isNotNull()
    is_rate = (F.col("discriminator") == "discount") & customer
    is_voucher = (F.col("discriminator") == "deductible") & customer
    rate = F.expr("try_cast(trim(discount_name) AS decimal(9,4))")
    rate_value = (F.lit(10) - rate) * F.col("order_amount") * F.lit(Decimal("0.1"))
    face = F.col("deductible_amount")
    capped = F.when(face.isNull(), F.lit(None)).when(F.col("order_amount") >= face, face).otherwise(
        F.col("order_amount")
    )
    return rows.groupBy(F.to_date("create_time").alias("day")).agg(
        F.count(F.lit(1)).alias("coupon_rows"),
        yuan_sum(F.col("reduce_amount")).alias("coupon_deduction"),
        F.count_if(is_rate).alias("rate_rows"),
        F.coalesce(F.sum(F.when(is_rate, rate_value)), F.lit(0)).cast("decimal(18,4)").alias("rate_discount"),
        F.count_if(is_voucher).alias("voucher_rows"),
        yuan_sum(F.when(is_voucher, capped)).alias("capped_voucher"),
    )


def daily_point_spend(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END, excluded=HOUSE_ACCOUNT,
                      label=CAMPUS_LABEL, prefix=SPEND_PREFIX) -> DataFrame:
    """Points spent at the smart campus per day, net of refunds, in yuan."""
    return point_spend_by_day(read_table(spark, root, "point_trace"), start, end, excluded, label, prefix)


def daily_order_summary(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
                        excluded=HOUSE_ACCOUNT) -> DataFrame:
    """Count and amount of campus purchase orders per day, excluding the house account."""
    return order_summary_by_day(read_table(spark, root, "order_v1"), start, end, excluded)


def _coupon_facts(spark, root, start, end, excluded):
    return coupon_facts_by_day(
        read_table(spark, root, "user_discount_detail"), read_table(spark, root, "user_discount"),
        start, end, excluded,
    )


def daily_coupon_deduction(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Coupon deductions used on campus per day (every account counts)."""
    facts = _coupon_facts(spark, root, start, end, HOUSE_ACCOUNT)
    return facts.filter(F.col("coupon_rows") > 0).select("day", "coupon_deduction")


def daily_rate_discount(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
                        excluded=HOUSE_ACCOUNT) -> DataFrame:
    """Value of rate coupons used on campus per day (rate '8' means 20% off)."""
    facts = _coupon_facts(spark, root, start, end, excluded)
    return facts.filter(F.col("rate_rows") > 0).select("day", "rate_discount")


def daily_capped_voucher(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
                         excluded=HOUSE_ACCOUNT) -> DataFrame:
    """Value of fixed-amount vouchers used on campus per day, each capped at its order amount."""
    facts = _coupon_facts(spark, root, start, end, excluded)
    return facts.filter(F.col("voucher_rows") > 0).select("day", "capped_voucher")


# ---------------------------------------------------------------- settlement


def settlement_rows(spark: SparkSession, root: str, start: str, end: str | None = None,
                    excluded=HOUSE_ACCOUNT, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One zero-filled settlement row per calendar day of the range (not stored)."""
    first, last = day_range(start, end)
    orders = order_summary_by_day(read_table(spark, root, "order_v1"), first, last, excluded)
    points = point_spend_by_day(read_table(spark, root, "point_trace"), first, last, excluded)
    coupons = _coupon_facts(spark, root, first, last, excluded).filter(F.col("coupon_rows") > 0).select(
        "day", "coupon_deduction"
    )
    zero = F.lit(0).cast(YUAN)
    spine = date_spine(spark, first, last, "day")
    joined = spine.join(orders, "day", "left").join(points, "day", "left").join(coupons, "day", "left")
    top_up = F.coalesce(F.col("points_spent"), zero)
    deduction = F.coalesce(F.col("coupon_deduction"), zero)
    stamp = ntz(as_of)
    return joined.select(
        F.col("day").alias("date"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("consumption_number"),
        F.coalesce(F.col("order_amount"), zero).alias("consumption_amount"),
        top_up.alias("top_up_amount"),
        deduction.alias("deduction_amount"),
        (top_up + deduction).cast(YUAN).alias("elimination_amount"),
        stamp.alias("created_date"),
        stamp.alias("modify_date"),
    )


def settle(spark: SparkSession, root: str, start: str, end: str | None = None, excluded=HOUSE_ACCOUNT,
           as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Settlement job: compute the range, store days not stored yet, return the full range.

    ``end`` defaults to ``start``; a reversed range is rejected.  The stored table
    (``store``, default a folder in the shared work area) holds at most one row per
    date, so reruns and restarts after a failed run add nothing twice.
    """
    rows = settlement_rows(spark, root, start, end, excluded, as_of).checkpoint()
    append_once(rows, store or default_store(spark, root, "use_asset_trace"), ["date"])
    return rows


def daily_settlement(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END, excluded=HOUSE_ACCOUNT,
                     as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Daily settlement of campus spending over the business span (see :func:`settle`)."""
    return settle(spark, root, start, end, excluded, as_of, store)


def payout_rows(settlement: DataFrame, shares: dict[str, Decimal] | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Split each day's due amount by payee share, rounded half to even; keep amounts above zero.

    The share list is a bounded parameter, so it is attached with ``explode`` of a
    literal array rather than a join.
    """
    shares = shares or DEFAULT_SHARES
    pairs = F.array(*[
        F.struct(F.lit(name).alias("merchant_name"), F.lit(Decimal(str(share))).alias("share"))
        for name, share in shares.items()
    ])
    stamp = ntz(as_of)
    split = settlement.select("date", "elimination_amount", F.explode(pairs).alias("p"))
    amount = F.bround(F.col("elimination_amount") * F.col("p.share"), 2).cast(YUAN)
    return split.select(
        "date", F.col("p.merchant_name").alias("merchant_name"), amount.alias("amount"),
        stamp.alias("created_date"), stamp.alias("modify_date"),
    ).filter(F.col("amount") > 0)


def payout_split(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END, excluded=HOUSE_ACCOUNT,
                 shares: dict[str, Decimal] | None = None, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Split settled days between payees and record each (day, payee) payout once."""
    rows = payout_rows(settlement_rows(spark, root, start, end, excluded, as_of), shares, as_of).checkpoint()
    append_once(rows, store or default_store(spark, root, "elimination_trace"), ["date", "merchant_name"])
    return rows


def paid_by_day(payouts: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Payouts recorded as done per settled day (retries each count)."""
    done = payouts.filter(date_between("date", start, end) & F.col("status").isin(*PAID_STATUSES))
    return done.groupBy("date").agg(F.sum("amount").cast(YUAN).alias("paid_amount"))


def reconcile(settlement: DataFrame, payouts: DataFrame, start, end) -> DataFrame:
    """Settlement rows with the paid amount and whether the day is closed."""
    zero = F.lit(0).cast(YUAN)
    paid = F.coalesce(F.col("paid_amount"), zero)
    due = F.col("elimination_amount")
    return settlement.join(paid_by_day(payouts, start, end), "date", "left").select(
        "date", "consumption_number", "consumption_amount", "top_up_amount", "deduction_amount",
        "elimination_amount", paid.alias("paid_amount"), ((paid >= due) | (due == 0)).alias("closed"),
    )


def settlement_reconciliation(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
                              excluded=HOUSE_ACCOUNT, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compare each settled day with the payouts recorded as done; mark it closed or open."""
    first, last = day_range(start, end)
    settlement = settlement_rows(spark, root, first, last, excluded, as_of)
    return reconcile(settlement, read_table(spark, root, "elimination_trace"), first, last)


def payouts_by_merchant(payouts: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    done = payouts.filter(date_between("date", start, end) & F.col("status").isin(*PAID_STATUSES))
    return done.groupBy("date", "merchant_name").agg(F.sum("amount").cast(YUAN).alias("amount"))


def merchant_payout_summary(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Completed payouts per day and merchant."""
    return payouts_by_merchant(read_table(spark, root, "elimination_trace"), start, end)


def merchant_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and day with movement: campus sales owed, payouts made and the balance still owed after that day."""
    none = F.lit(0).cast("decimal(18,2)")
    owed = merchant_order_attribution(spark, root).select("day", "merchant", F.col("amount").alias("owed"), none.alias("paid"))
    paid = merchant_payout_summary(spark, root).select(
        F.col("date").alias("day"), F.col("merchant_name").alias("merchant"), none.alias("owed"), F.col("amount").alias("paid"))
    days = owed.unionByName(paid).groupBy("day", "merchant").agg(yuan_sum(F.col("owed")).alias("owed"),
                                                                 yuan_sum(F.col("paid")).alias("paid"))
    so_far = Window.partitionBy("merchant").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance", F.sum(F.col("owed") - F.col("paid")).over(so_far).cast("decimal(18,2)"))


def coupon_reduction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every coupon use with the reduction its coupon's terms give and how the recorded one compares.

    ``finding`` is ``no_coupon``, ``no_terms``, ``no_amount``, ``match`` (within a
    cent) or ``differs``.  Of coupons that share an id the first by terms counts.
    """
    uses = read_table(spark, root, "user_discount_detail").filter(F.col("type") == COUPON_USE).drop("type")
    coupons = read_table(spark, root, "user_discount").filter(F.col("id").isNotNull()).groupBy(
        F.col("id").alias("user_discount_id")).agg(F.min(F.struct("discount_name", "deductible_amount")).alias("terms"))
    rate = F.expr("try_cast(trim(terms.discount_name) AS decimal(9,4))")
    face, amount = F.col("terms.deductible_amount"), F.col("order_amount")
    expected = F.when(F.col("discriminator") == "discount", (F.lit(10) - rate) * amount * F.lit(Decimal("0.1"))).when(
        F.col("discriminator") == "deductible", F.when(face <= amount, face).when(face > amount, amount))
    finding = (F.when(F.col("terms").isNull(), "no_coupon").when(F.col("expected").isNull(), "no_terms")
               .when(F.col("reduce_amount").isNull(), "no_amount")
               .when(F.abs(F.col("reduce_amount") - F.col("expected")) <= F.lit(Decimal("0.01")), "match").otherwise("differs"))
    return uses.join(coupons, "user_discount_id", "left").withColumn("expected", expected.cast("decimal(18,4)")).withColumn(
        "finding", finding).drop("terms")


def settlement_report(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END, excluded=HOUSE_ACCOUNT,
                      as_of=DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Write the reconciliation and merchant payout tables of a range as one report bundle."""
    first, last = day_range(start, end)
    payouts = read_table(spark, root, "elimination_trace")
    reports = {
        "reconciliation": reconcile(settlement_rows(spark, root, first, last, excluded, as_of), payouts, first, last),
        "merchant_payouts": payouts_by_merchant(payouts, first, last),
    }
    target = folder or default_store(spark, root, "reports", f"settlement_{first}_{last}")
    return write_report_bundle(reports, target)


def settlement_csv_export(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END, excluded=HOUSE_ACCOUNT,
                          as_of=DEFAULT_AS_OF, mode: str = "overwrite", path: str | None = None) -> DataFrame:
    """Export the settlement of a range as comma-separated text with a header line.

    Each export is a new run folder under ``path``; ``mode`` decides whether it
    replaces the current export or is added to it (see ``sources.files.export_paths``).
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    first, last = day_range(start, end)
    rows = settlement_rows(spark, root, first, last, excluded, as_of).checkpoint()
    target = path or default_store(spark, root, "exports", f"settlement_{first}_{last}")
    # One row per day: a single ordered file is what finance opens.
    write_delimited(rows.orderBy("date").coalesce(1), target, ",", mode)
    return rows


# ---------------------------------------------------------------- subsidy and order reports


def subsidy_rows(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END, excluded=HOUSE_ACCOUNT) -> DataFrame:
    """Daily subsidy beside order count and amount; days with any figure, no gap filling.

    The four daily tables are stacked and summed per day, one shuffle of tiny
    per-day rows instead of a chain of full outer joins.
    """
    first, last = day_range(start, end)
    zero2 = F.lit(0).cast(YUAN)
    zero4 = F.lit(0).cast("decimal(18,4)")
    orders = order_summary_by_day(read_table(spark, root, "order_v1"), first, last, excluded).select(
        "day", "order_count", "order_amount", zero2.alias("points_spent"), zero4.alias("rate_discount"),
        zero2.alias("capped_voucher"))
    points = point_spend_by_day(read_table(spark, root, "point_trace"), first, last, excluded).select(
        "day", F.lit(0).cast("bigint").alias("order_count"), zero2.alias("order_amount"), "points_spent",
        zero4.alias("rate_discount"), zero2.alias("capped_voucher"))
    facts = _coupon_facts(spark, root, first, last, excluded).filter(
        (F.col("rate_rows") > 0) | (F.col("voucher_rows") > 0)).select(
        "day", F.lit(0).cast("bigint").alias("order_count"), zero2.alias("order_amount"), zero2.alias("points_spent"),
        F.when(F.col("rate_rows") > 0, F.col("rate_discount")).otherwise(zero4).alias("rate_discount"),
        F.when(F.col("voucher_rows") > 0, F.col("capped_voucher")).otherwise(zero2).alias("capped_voucher"))
    stacked = orders.unionByName(points).unionByName(facts)
    summed = stacked.groupBy("day").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("order_amount").cast(YUAN).alias("order_amount"),
        F.sum("points_spent").cast(YUAN).alias("points_spent"),
        F.sum("rate_discount").cast("decimal(18,4)").alias("rate_discount"),
        F.sum("capped_voucher").cast(YUAN).alias("capped_voucher"),
    )
    return summed.withColumn(
        "subsidy", (F.col("points_spent") + F.col("rate_discount") + F.col("capped_voucher")).cast("decimal(18,4)")
    )


def subsidy_summary(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
                    excluded=HOUSE_ACCOUNT) -> DataFrame:
    """Daily platform subsidy: points spent plus rate and voucher coupon value."""
    return subsidy_rows(spark, root, start, end, excluded)


SUBSIDY_METRICS = ["order_count", "order_amount", "points_spent", "rate_discount", "capped_voucher", "subsidy"]


def subsidy_report_transposed(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
                              excluded=HOUSE_ACCOUNT) -> DataFrame:
    """Subsidy summary with metrics as rows and the range's days as columns (yyyy-MM-dd).

    The column list is the day range itself, a bounded parameter, so the pivot
    needs no pass over the data to find its values.  Days without any figure are
    null columns.
    """
    first, last = day_range(start, end)
    summary = subsidy_rows(spark, root, first, last, excluded)
    long = summary.select(
        F.date_format("day", "yyyy-MM-dd").alias("day"),
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(20,4)").alias("value"))
            for m in SUBSIDY_METRICS
        ])).alias("m"),
    ).select("day", "m.metric", "m.value")
    days = [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]
    order = F.array_position(F.array(*[F.lit(m) for m in SUBSIDY_METRICS]), F.col("metric"))
    wide = long.groupBy("metric").pivot("day", days).agg(F.first("value"))
    return wide.withColumn("metric_order", order.cast("int"))


def report_with_total(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
                      excluded=HOUSE_ACCOUNT) -> DataFrame:
    """Daily order summary with one appended grand-total row (sums of the daily rows)."""
    daily = order_summary_by_day(read_table(spark, root, "order_v1"), start, end, excluded)
    # The global aggregate returns exactly one row even when there are no days.
    total = daily.agg(
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        yuan_sum(F.col("order_amount")).alias("order_amount"),
    ).select(F.lit(None).cast("date").alias("day"), "order_count", "order_amount", F.lit(True).alias("is_total"))
    return daily.withColumn("is_total", F.lit(False)).unionByName(total)


def device_merchant(doc: str = "_doc"):
    """Merchant named by the order's parsed JSON content; 'other' when it cannot be read.

    ``doc`` is a variant column made with ``single_object(content)``.  The content
    must be a well-formed JSON object whose ``deviceMerchant`` is a string; null,
    empty, truncated or non-object content, an absent or null field and a
    non-string value all give 'other'.
    """
    parsed = F.col(doc)
    field = F.try_variant_get(parsed, "$.deviceMerchant", "string")
    is_string = F.schema_of_variant(F.try_variant_get(parsed, "$.deviceMerchant", "variant")) == "STRING"
    return F.when(is_string & field.isNotNull(), field).otherwise(F.lit("other"))


def merchant_orders_by_day(orders: DataFrame, start=SPAN_START, end=SPAN_END, excluded=HOUSE_ACCOUNT) -> DataFrame:
    rows = orders.filter(
        (F.col("specific_type") == CAMPUS_PURCHASE)
        & (F.col("type") == SPEND)
        & _excluded("flow_number", excluded)
        & in_days("created_date", start, end)
    )
    # Parse each content once; the merchant expression reads the parsed value several times.
    parsed = rows.select("created_date", "point", single_object(F.col("content")).alias("_doc"))
    return parsed.groupBy(F.to_date("created_date").alias("day"), device_merchant().alias("merchant")).agg(
        F.count(F.lit(1)).alias("order_count"),
        cents_to_yuan(F.sum(F.abs(F.col("point")))).alias("amount"),
    )


def merchant_order_attribution(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
                               excluded=HOUSE_ACCOUNT) -> DataFrame:
    """Campus order amount and count per day and merchant (merchant from the order's JSON)."""
    return merchant_orders_by_day(read_table(spark, root, "order_v1"), start, end, excluded)


def points_by_type(spark: SparkSession, root: str, cutoff: str = "2024-10-01 00:00:00") -> DataFrame:
    """Signed net points by specific type for rows strictly after the cutoff (all accounts)."""
    rows = read_table(spark, root, "point_trace").filter(F.col("create_date") > ntz(cutoff))
    return rows.groupBy("specific_type").agg(
        F.sum("change").cast("bigint").alias("change_sum"), F.count(F.lit(1)).alias("row_count")
    )


# ---------------------------------------------------------------- the same results as DuckDB SQL

_RANGE = "create_date >= TIMESTAMP '2024-09-01' AND create_date < TIMESTAMP '2025-01-01'"

DAILY_POINT_SPEND_SQL = f"""
SELECT CAST(create_date AS DATE) AS day,
       CAST(abs(sum(change)) / 100 AS DECIMAL(18,2)) AS points_spent
FROM point_trace
WHERE type = 2 AND long_describe = 'smart campus' AND starts_with(short_describe, 'deduct')
  AND login_id IS NOT NULL AND login_id <> '19990000001' AND {_RANGE}
GROUP BY 1
"""

DAILY_ORDER_SUMMARY_SQL = """
SELECT CAST(created_date AS DATE) AS day, count(*) AS order_count,
       CAST(abs(sum(point)) / 100 AS DECIMAL(18,2)) AS order_amount
FROM order_v1
WHERE specific_type = 4 AND type = 2 AND flow_number IS NOT NULL AND flow_number <> '19990000001'
  AND created_date >= TIMESTAMP '2024-09-01' AND created_date < TIMESTAMP '2025-01-01'
GROUP BY 1
"""

_COUPON_USES = """
SELECT d.*, c.discount_name, c.deductible_amount
FROM user_discount_detail d JOIN user_discount c ON d.user_discount_id = c.id
WHERE d.type = 2 AND c.scope = 'school'
  AND d.create_time >= TIMESTAMP '2024-09-01' AND d.create_time < TIMESTAMP '2025-01-01'
"""

DAILY_COUPON_DEDUCTION_SQL = f"""
SELECT CAST(create_time AS DATE) AS day,
       CAST(coalesce(sum(reduce_amount), 0) AS DECIMAL(18,2)) AS coupon_deduction
FROM ({_COUPON_USES}) u
GROUP BY 1
"""

DAILY_RATE_DISCOUNT_SQL = f"""
SELECT CAST(create_time AS DATE) AS day,
       CAST(coalesce(sum((10 - try_cast(trim(discount_name) AS DECIMAL(9,4))) * order_amount * 0.1), 0)
            AS DECIMAL(18,4)) AS rate_discount
FROM ({_COUPON_USES}) u
WHERE discriminator = 'discount' AND login_id <> '19990000001'
GROUP BY 1
"""

DAILY_CAPPED_VOUCHER_SQL = f"""
SELECT CAST(create_time AS DATE) AS day,
       CAST(coalesce(sum(CASE WHEN deductible_amount IS NULL THEN NULL
                              WHEN order_amount >= deductible_amount THEN deductible_amount
                              ELSE order_amount END), 0) AS DECIMAL(18,2)) AS capped_voucher
FROM ({_COUPON_USES}) u
WHERE discriminator = 'deductible' AND login_id <> '19990000001'
GROUP BY 1
"""

DAILY_SETTLEMENT_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(d)
), o AS ({DAILY_ORDER_SUMMARY_SQL}), p AS ({DAILY_POINT_SPEND_SQL}), c AS ({DAILY_COUPON_DEDUCTION_SQL})
SELECT days.date,
       CAST(coalesce(o.order_count, 0) AS BIGINT) AS consumption_number,
       CAST(coalesce(o.order_amount, 0) AS DECIMAL(18,2)) AS consumption_amount,
       CAST(coalesce(p.points_spent, 0) AS DECIMAL(18,2)) AS top_up_amount,
       CAST(coalesce(c.coupon_deduction, 0) AS DECIMAL(18,2)) AS deduction_amount,
       CAST(coalesce(p.points_spent, 0) + coalesce(c.coupon_deduction, 0) AS DECIMAL(18,2)) AS elimination_amount,
       TIMESTAMP '2025-01-01 00:00:00' AS created_date,
       TIMESTAMP '2025-01-01 00:00:00' AS modify_date
FROM days LEFT JOIN o ON o.day = days.date LEFT JOIN p ON p.day = days.date LEFT JOIN c ON c.day = days.date
"""

PAYOUT_SPLIT_SQL = f"""
WITH s AS ({DAILY_SETTLEMENT_SQL}),
shares(merchant_name, share) AS (VALUES ('payee_a', 0.8), ('payee_b', 0.2)),
x AS (
  SELECT s.date, shares.merchant_name,
         CAST(round_even(s.elimination_amount * CAST(shares.share AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) AS amount,
         s.created_date, s.modify_date
  FROM s, shares
)
SELECT * FROM x WHERE amount > 0
"""

SETTLEMENT_RECONCILIATION_SQL = f"""
WITH s AS ({DAILY_SETTLEMENT_SQL}),
paid AS (
  SELECT date, CAST(sum(amount) AS DECIMAL(18,2)) AS paid_amount FROM elimination_trace
  WHERE status IN ('success', 'no_need') AND date BETWEEN DATE '2024-09-01' AND DATE '2024-12-31'
  GROUP BY date
)
SELECT s.date, s.consumption_number, s.consumption_amount, s.top_up_amount, s.deduction_amount,
       s.elimination_amount, CAST(coalesce(paid.paid_amount, 0) AS DECIMAL(18,2)) AS paid_amount,
       (coalesce(paid.paid_amount, 0) >= s.elimination_amount OR s.elimination_amount = 0) AS closed
FROM s LEFT JOIN paid ON paid.date = s.date
"""

MERCHANT_PAYOUT_SUMMARY_SQL = """
SELECT date, merchant_name, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM elimination_trace
WHERE status IN ('success', 'no_need') AND date BETWEEN DATE '2024-09-01' AND DATE '2024-12-31'
GROUP BY date, merchant_name
"""

SETTLEMENT_REPORT_SQL = f"""
SELECT 'reconciliation' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({SETTLEMENT_RECONCILIATION_SQL}) r
UNION ALL
SELECT 'merchant_payouts' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({MERCHANT_PAYOUT_SUMMARY_SQL}) m
"""

_RATE_BY_DAY = DAILY_RATE_DISCOUNT_SQL
_VOUCHER_BY_DAY = DAILY_CAPPED_VOUCHER_SQL

SUBSIDY_SUMMARY_SQL = f"""
WITH o AS ({DAILY_ORDER_SUMMARY_SQL}), p AS ({DAILY_POINT_SPEND_SQL}),
r AS ({_RATE_BY_DAY}), v AS ({_VOUCHER_BY_DAY}),
days AS (SELECT day FROM o UNION SELECT day FROM p UNION SELECT day FROM r UNION SELECT day FROM v)
SELECT days.day,
       CAST(coalesce(o.order_count, 0) AS BIGINT) AS order_count,
       CAST(coalesce(o.order_amount, 0) AS DECIMAL(18,2)) AS order_amount,
       CAST(coalesce(p.points_spent, 0) AS DECIMAL(18,2)) AS points_spent,
       CAST(coalesce(r.rate_discount, 0) AS DECIMAL(18,4)) AS rate_discount,
       CAST(coalesce(v.capped_voucher, 0) AS DECIMAL(18,2)) AS capped_voucher,
       CAST(coalesce(p.points_spent, 0) + coalesce(r.rate_discount, 0) + coalesce(v.capped_voucher, 0)
            AS DECIMAL(18,4)) AS subsidy
FROM days LEFT JOIN o USING (day) LEFT JOIN p USING (day) LEFT JOIN r USING (day) LEFT JOIN v USING (day)
"""

REPORT_WITH_TOTAL_SQL = f"""
WITH d AS ({DAILY_ORDER_SUMMARY_SQL})
SELECT day, order_count, order_amount, false AS is_total FROM d
UNION ALL
SELECT CAST(NULL AS DATE) AS day, CAST(coalesce(sum(order_count), 0) AS BIGINT) AS order_count,
       CAST(coalesce(sum(order_amount), 0) AS DECIMAL(18,2)) AS order_amount, true AS is_total FROM d
"""

MERCHANT_ORDER_ATTRIBUTION_SQL = """
SELECT CAST(created_date AS DATE) AS day,
       CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT'
                 AND json_type(content, '$.deviceMerchant') = 'VARCHAR'
            THEN json_extract_string(content, '$.deviceMerchant') ELSE 'other' END AS merchant,
       count(*) AS order_count,
       CAST(sum(abs(point)) / 100 AS DECIMAL(18,2)) AS amount
FROM order_v1
WHERE specific_type = 4 AND type = 2 AND flow_number IS NOT NULL AND flow_number <> '19990000001'
  AND created_date >= TIMESTAMP '2024-09-01' AND created_date < TIMESTAMP '2025-01-01'
GROUP BY 1, 2
"""

MERCHANT_STATEMENT_SQL = f"""
SELECT day, merchant, CAST(sum(owed) AS DECIMAL(18,2)) AS owed, CAST(sum(paid) AS DECIMAL(18,2)) AS paid,
       CAST(sum(sum(owed) - sum(paid)) OVER (PARTITION BY merchant ORDER BY day) AS DECIMAL(18,2)) AS balance
FROM (SELECT day, merchant, amount AS owed, 0 AS paid FROM ({MERCHANT_ORDER_ATTRIBUTION_SQL}) o
      UNION ALL SELECT date, merchant_name, 0, amount FROM ({MERCHANT_PAYOUT_SUMMARY_SQL}) p) m
GROUP BY day, merchant
"""

COUPON_REDUCTION_AUDIT_SQL = """
WITH coupons AS (
  SELECT id, discount_name, deductible_amount FROM user_discount WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY discount_name NULLS FIRST, deductible_amount NULLS FIRST) = 1),
rows AS (
  SELECT d.*, c.id AS coupon, CAST(CASE discriminator
      WHEN 'discount' THEN (10 - try_cast(trim(discount_name) AS DECIMAL(9,4))) * order_amount * 0.1
      WHEN 'deductible' THEN CASE WHEN deductible_amount <= order_amount THEN deductible_amount
                                  WHEN deductible_amount > order_amount THEN order_amount END END AS DECIMAL(18,4)) AS expected
  FROM user_discount_detail d LEFT JOIN coupons c ON c.id = d.user_discount_id WHERE type = 2)
SELECT user_discount_id, login_id, create_time, discriminator, order_amount, reduce_amount, expected,
  CASE WHEN coupon IS NULL THEN 'no_coupon' WHEN expected IS NULL THEN 'no_terms' WHEN reduce_amount IS NULL THEN 'no_amount'
       WHEN abs(reduce_amount - expected) <= 0.01 THEN 'match' ELSE 'differs' END AS finding
FROM rows
"""

POINTS_BY_TYPE_SQL = """
SELECT specific_type, CAST(sum(change) AS BIGINT) AS change_sum, count(*) AS row_count
FROM point_trace WHERE create_date > TIMESTAMP '2024-10-01 00:00:00'
GROUP BY specific_type
"""


# ---------------------------------------------------------------- payout retries

FAILED_STATUS = "fail"


def payout_retry_report(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Per settled day and merchant: payout attempts, failures, whether a failure was retried, final status.

    Attempts are ordered by (created_date, payout_id); ``retried`` is true when a
    failed attempt is followed by a later one.  ``paid_amount`` sums attempts whose
    status is exactly 'success' or 'no_need'.  One aggregate per (day, merchant).
    """
    payouts = read_table(spark, root, "elimination_trace").filter(date_between("date", start, end))
    order = F.struct("created_date", "payout_id")
    failed = F.col("status") == FAILED_STATUS
    per = payouts.groupBy("date", "merchant_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failures"),
        F.min(F.when(failed, order)).alias("_first_fail"),
        F.max(order).alias("_last"),
        F.max_by("status", order).alias("final_status"),
        yuan_sum(F.when(F.col("status").isin(*PAID_STATUSES), F.col("amount"))).alias("paid_amount"),
    )
    retried = F.coalesce(F.col("_first_fail") < F.col("_last"), F.lit(False))
    return per.select("date", "merchant_name", "attempts", "failures", retried.alias("retried"), "final_status",
                      "paid_amount")


PAYOUT_RETRY_REPORT_SQL = """
SELECT date, merchant_name, count(*) AS attempts, count(*) FILTER (WHERE status = 'fail') AS failures,
       coalesce(min((created_date, payout_id)) FILTER (WHERE status = 'fail') < max((created_date, payout_id)), false)
         AS retried,
       arg_max(status, (created_date, payout_id)) AS final_status,
       CAST(coalesce(sum(amount) FILTER (WHERE status IN ('success', 'no_need')), 0) AS DECIMAL(18,2)) AS paid_amount
FROM elimination_trace WHERE date BETWEEN DATE '2024-09-01' AND DATE '2024-12-31'
GROUP BY date, merchant_name
"""
