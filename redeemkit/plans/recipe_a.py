"""Recipe A: offline and online behaviour, 115 predictors over three folds.

Folds (2016, inclusive): receipts of 16 Apr-15 May and 16 May-15 Jun are
labelled for training, the July offers are scored.  A fold's history holds
rows paid in its paid range plus rows *without coupon* received in a
second range; repeats count.  Feature groups:

* user (27), user-by-offer (7), merchant (20), coupon (5), discount text
  (4) and user-merchant (12) statistics over the history;
* counts and cadences inside the label window (15) and before/after
  sequence features (6), which look ahead inside the window;
* online behaviour of the user (10) and cross-channel shares (3).

Counts over no rows are NULL (so are ratios built on them), except ``u1``
and ``m2`` which are 0 for an entity without history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemkit.functions import calendar as cal
from redeemkit.functions import discount as disc
from redeemkit.functions import events as ev
from redeemkit.functions.ratios import nullif_zero, ratio, zero_if_null
from redeemkit.operators.joins import join_on
from redeemkit.operators.sequences import day_profile
from redeemkit.plans import folds
from redeemkit.plans.discounts import encode_discount
from redeemkit.sources import inputs
from redeemkit.sources.reference_sql import CLEAN_VIEWS_SQL
from redeemkit.sources.schemas import SOURCE_COLUMNS
from redeemkit.sources.storage import new_run_dir, staged

USER = ["u1", "u2", "u3", "u4", "u5", "u6", "u7", "u8", "u9", "u10", "u11", "u19", "u20", "u21",
        "u22", "u23", "u24", "u25", "u27", "u28", "u32", "u35", "u36", "u37", "u45", "u48", "u49"]
USER_COUPON = ["u47", "u33", "u34"]
USER_DISCOUNT = ["u41", "u42", "u43", "u44"]
MERCHANT = ["m0", "m1", "m2", "m3", "m4", "m7", "m8", "m9", "m10", "m11", "m12", "m13", "m14",
            "m15", "m18", "m19", "m20", "m21", "m22", "m23"]
COUPON = ["c1", "c2", "c3", "c4", "c12"]
DISCOUNT = ["c8", "c9", "c10", "c11"]
PAIR = ["um1", "um2", "um3", "um4", "um5", "um6", "um7", "um8", "um9", "um10", "um11", "um12"]
WINDOW = ["m5", "m6", "c5", "o1", "o2", "o7", "o8", "o9", "o10", "o11", "o12", "o13", "o14", "o15", "o16"]
SEQUENCE = ["o3", "o4", "o5", "o6", "o17", "o18"]
ONLINE = ["on_u1", "on_u2", "on_u3", "on_u4", "on_u5", "on_u6", "on_u7", "on_u8", "on_u9", "on_u10",
          "on_u11", "on_u12", "on_u13"]
#: What identifies an offer, whoever receives it.
OFFER = ["merchant_id", "coupon_id", "discount_raw"]
#: Rows of customers that one task sorts at a time.  With some 70 totals each, they fit into a task's memory.
CUSTOMER_ROWS = 400_000
#: Distance class of receipts whose distance is unknown, beyond the farthest known class.
UNKNOWN_DISTANCE = 11
ROW = ["distance", "discount_rate", "weekday", "day", "discount_type", "c6"]
#: The 115 model inputs of recipe A.
PREDICTORS = (ROW + USER + USER_COUPON + USER_DISCOUNT + MERCHANT + COUPON + DISCOUNT + PAIR
              + WINDOW + SEQUENCE + ONLINE)



def _rate() -> Column:
    return disc.price_rate(F.col("discount_raw"))


def history_rows(log: DataFrame, number: int) -> DataFrame:
    return folds.history(log, folds.fold("A", number))


def _n(cond: Column) -> Column:
    return ev.count_or_null(cond)


def _nd(c: Column, cond: Column) -> Column:
    return nullif_zero(ev.count_distinct_if(c, cond))


def _stats(over: Column, cond: Column) -> list[Column]:
    v = F.when(cond, over).cast("double")
    return [F.avg(v), F.min(v), F.max(v)]


# ---------------------------------------------------------------- history statistics

def _user_totals(of: Column, over: Callable[[Column], Column] = lambda total: total) -> dict[str, Column]:
    """Per-user totals of the history rows ``of``; ``over`` may put each over a window."""
    used = of & ev.used()
    totals = {
        "u2": _n(used), "u3": _n(of & ev.unused()), "u5": _n(of & ev.plain()),
        "u10": F.avg(F.when(used, ev.gap())), "u21": _n(used & (ev.gap() <= ev.HORIZON_DAYS)),
        **dict(zip(("u45", "u27", "u28"), _stats(_rate(), used))),
        **dict(zip(("u35", "u36", "u37"), _stats(F.col("distance"), used))),
        "u48": _n(of & F.col("discount_raw").contains(":")), "u49": _n(of & F.col("discount_raw").contains("."))}
    return {name: over(total) for name, total in totals.items()} | {
        "u6": ev.cadence(F.col("date_paid"), of & ev.plain(), over),
        "u7": ev.cadence(F.col("date_paid"), used, over)}


def _user_ratios() -> list[Column]:
    """The user statistics that follow from the totals."""
    c = F.col
    u1 = zero_if_null(c("u2")) + zero_if_null(c("u3"))
    u25 = c("u2") + c("u5")
    return [u1.alias("u1"), ratio(c("u2"), u1).alias("u4"), ratio(c("u2"), c("u3")).alias("u19"),
            u25.alias("u25"), ratio(c("u2"), u25).alias("u20"),
            (c("u6") / 15.0).alias("u8"), (c("u7") / 15.0).alias("u9"), (c("u10") / 15.0).alias("u11"),
            ratio(c("u21"), c("u2")).alias("u22"), ratio(c("u21"), c("u3")).alias("u23"),
            ratio(c("u21"), u1).alias("u24")]


def user_stats(h: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """A1: 27 per-user statistics."""
    s = h.groupBy(*by, "user_id").agg(*(total.alias(name) for name, total in _user_totals(F.lit(True)).items()),
                                      _nd(F.col("coupon_id"), ev.used()).alias("u32"))
    return s.select("*", *_user_ratios()).select(*by, "user_id", *USER)


def user_coupon_stats(h: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (user, coupon): receipts of that coupon in the history (u47)."""
    return (h.where(ev.has_coupon() & ev.received()).groupBy(*by, "user_id", "coupon_id")
            .agg(F.count(F.lit(1)).alias("u47")))


def user_discount_stats(h: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (user, discount text): rows, used rows, unused rows and the used share."""
    s = h.where(F.col("discount_raw").isNotNull()).groupBy(*by, "user_id", "discount_raw").agg(
        F.count(F.lit(1)).alias("u41"), _n(ev.used()).alias("u42"), _n(ev.unused()).alias("u43"))
    return s.withColumn("u44", ratio(F.col("u42"), F.col("u41")))


def merchant_stats(h: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """A3: 20 per-merchant statistics."""
    rate_mean, rate_min, rate_max = _stats(_rate(), ev.used())
    dist_mean, dist_min, dist_max = _stats(F.col("distance"), ev.used())
    s = h.groupBy(*by, "merchant_id").agg(
        _n(ev.paid()).alias("m0"), _n(ev.used()).alias("m1"), _n(ev.received()).alias("m3"),
        _n(ev.unused()).alias("m7"),
        rate_mean.alias("m8"), rate_max.alias("m9"), rate_min.alias("m10"),
        _nd(F.col("user_id"), ev.used()).alias("m11"), _nd(F.col("user_id"), ev.received()).alias("m12"),
        _nd(F.col("coupon_id"), ev.used()).alias("m15"), _nd(F.col("coupon_id"), ev.received()).alias("m18"),
        ev.cadence(F.col("date_paid"), ev.used()).alias("m20"),
        dist_mean.alias("m21"), dist_min.alias("m22"), dist_max.alias("m23"))
    c = F.col
    return s.select(
        "*", (zero_if_null(c("m0")) - zero_if_null(c("m1"))).alias("m2"),
        ratio(c("m1"), c("m3")).alias("m4"), ratio(c("m11"), c("m12")).alias("m13"),
        ratio(c("m1"), c("m12")).alias("m14"), ratio(c("m15"), c("m18")).alias("m19"),
    ).select(*by, "merchant_id", *MERCHANT)


def coupon_stats(h: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """A4: per coupon, rows, used rows, their share, unused remainder, redemption cadence."""
    s = h.where(ev.has_coupon()).groupBy(*by, "coupon_id").agg(
        F.count(F.lit(1)).alias("c1"), _n(ev.used()).alias("c2"),
        ev.cadence(F.col("date_paid"), ev.used()).alias("c12"))
    return s.select(*by, "coupon_id", "c1", "c2", ratio(F.col("c2"), F.col("c1")).alias("c3"),
                    (F.col("c1") - F.col("c2")).alias("c4"), "c12")


def discount_stats(h: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """A5: per discount text, rows, used rows, unused rows and the used share."""
    s = h.where(F.col("discount_raw").isNotNull()).groupBy(*by, "discount_raw").agg(
        F.count(F.lit(1)).alias("c8"), _n(ev.used()).alias("c9"), _n(ev.unused()).alias("c10"))
    return s.withColumn("c11", ratio(F.col("c9"), F.col("c8")))


def _pair_totals(of: Column) -> dict[str, Column]:
    """Coupon, unused, used, paid and plain rows among the history rows ``of``."""
    return {"um1": _n(of & ev.has_coupon()), "um2": _n(of & ev.unused()), "um3": _n(of & ev.used()),
            "um6": _n(of & ev.paid()), "um7": _n(of & ev.plain())}


def pair_stats(h: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (user, merchant): coupon, unused, used, paid and plain rows."""
    return h.groupBy(*by, "user_id", "merchant_id").agg(
        *(total.alias(name) for name, total in _pair_totals(F.lit(True)).items()))


def user_reach_stats(h: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per user: distinct merchants overall and among used coupons."""
    return h.groupBy(*by, "user_id").agg(
        _nd(F.col("merchant_id"), F.lit(True)).alias("um9"),
        _nd(F.col("merchant_id"), ev.used()).alias("um10"))


def receipt_day_stats(h: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (user, merchant, receipt day): receipts in the history (um8)."""
    return (h.where(ev.received()).groupBy(*by, "user_id", "merchant_id", "date_received")
            .agg(F.count(F.lit(1)).alias("um8")))


# ---------------------------------------------------------------- label-window features

def _attach(x: DataFrame, tables: dict[tuple[str, ...], DataFrame], by: tuple[str, ...]) -> DataFrame:
    """Left-join every per-key table onto ``x`` (``coupon_id`` keys match NULL to NULL)."""
    out = x
    for keys, table in tables.items():
        out = join_on(out, table, list(by) + list(keys), "left")
    return out


def window_tables(x: DataFrame, by: tuple[str, ...] = ()) -> dict[tuple[str, ...], DataFrame]:
    """A7 per key: counts and distinct counts of groups of ``x``, and the
    user's receipt cadence; one aggregation per key."""
    day = "date_received"
    n = F.count(F.lit(1))

    def g(keys: list[str], *aggs: Column) -> DataFrame:
        return x.groupBy(*by, *keys).agg(*aggs)

    def nd(col: str) -> Column:
        return F.count_distinct(F.col(col))

    return {
        ("merchant_id", day): g(["merchant_id", day], n.alias("m5"), nd("user_id").alias("m6")),
        ("coupon_id", day): g(["coupon_id", day], n.alias("c5")),
        ("user_id",): g(["user_id"], n.alias("o1"), nd("merchant_id").alias("o9"),
                        nd("coupon_id").alias("o12"), ev.cadence(F.col(day)).alias("o7")),
        ("user_id", "coupon_id"): g(["user_id", "coupon_id"], n.alias("o2")),
        ("user_id", "merchant_id"): g(["user_id", "merchant_id"], n.alias("o8")),
        ("user_id", day): g(["user_id", day], n.alias("o10")),
        ("user_id", "coupon_id", day): g(["user_id", "coupon_id", day], n.alias("o11")),
        ("merchant_id",): g(["merchant_id"], n.alias("o13"), nd("user_id").alias("o15"),
                            nd("coupon_id").alias("o16")),
        ("merchant_id", "coupon_id"): g(["merchant_id", "coupon_id"], n.alias("o14")),
    }


def window_stats(x: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """A7 on every row of ``x``."""
    return _attach(x, window_tables(x, by), by)


def sequence_tables(x: DataFrame, by: tuple[str, ...] = ()) -> dict[tuple[str, ...], DataFrame]:
    """A8 per (user, day) and (user, coupon, day): receipts of the user (and of
    the user-coupon pair) on earlier and later days, and the days to the
    user's previous and next receipt day (-1 if none)."""
    day = "date_received"
    b = list(by)
    user = day_profile(x, b + ["user_id"], day).select(
        *b, "user_id", day, F.col("before").alias("o3"), F.col("after").alias("o4"),
        F.coalesce(F.datediff(day, "prev_day"), F.lit(-1)).alias("o17"),
        F.coalesce(F.datediff("next_day", day), F.lit(-1)).alias("o18"))
    pair = day_profile(x, b + ["user_id", "coupon_id"], day).select(
        *b, "user_id", "coupon_id", day, F.col("before").alias("o5"), F.col("after").alias("o6"))
    return {("user_id", day): user, ("user_id", "coupon_id", day): pair}


def sequence_stats(x: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """A8 on every row of ``x``."""
    return _attach(x, sequence_tables(x, by), by)


def receipt_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of 16 May to 15 June with before/after counts and neighbour gaps."""
    f = folds.fold("A", 2)
    x = folds.label_window(inputs.coupon_log(spark, data_dir, folds.label_hint(f)), f)
    out = sequence_stats(x.select(*SOURCE_COLUMNS))
    return out.select(*SOURCE_COLUMNS, *[F.col(c).cast("long") for c in ("o3", "o4", "o5", "o6")],
                      "o17", "o18")


def user_purchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: purchases without coupon and coupon redemptions, and mean days between."""
    log = inputs.coupon_log(spark, data_dir)
    return log.where(ev.plain() | ev.used()).groupBy("user_id").agg(
        ev.count_if(ev.plain()).alias("plain_purchases"),
        ev.cadence(F.col("date_paid"), ev.plain()).alias("plain_cadence"),
        ev.count_if(ev.used()).alias("used_purchases"),
        ev.cadence(F.col("date_paid"), ev.used()).alias("used_cadence"))


# ---------------------------------------------------------------- online features

def online_totals(h_online: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per user: rows of the online history by action and coupon use."""
    a, coupon = F.col("action"), F.col("coupon_id").isNotNull()
    return h_online.groupBy(*by, "user_id").agg(
        F.count(F.lit(1)).alias("on_u1"), _n(a == 0).alias("on_u2"), _n(a == 1).alias("on_u4"),
        _n(coupon).alias("on_u6"), _n(coupon & ~ev.paid()).alias("on_u8"),
        _n(coupon & ev.paid()).alias("on_u9"))


def _online_ratios() -> list[Column]:
    """Online shares, and shares against the user's used (u2) and unused (u3) offline coupons."""
    c = F.col
    u1 = zero_if_null(c("u2")) + zero_if_null(c("u3"))
    return [ratio(c("on_u2"), c("on_u1")).alias("on_u3"), ratio(c("on_u4"), c("on_u1")).alias("on_u5"),
            ratio(c("on_u6"), c("on_u1")).alias("on_u7"), ratio(c("on_u9"), c("on_u6")).alias("on_u10"),
            ratio(c("u3"), c("on_u8") + c("u3")).alias("on_u11"),
            ratio(c("u2"), c("on_u9") + c("u2")).alias("on_u12"),
            ratio(u1, c("on_u6") + u1).alias("on_u13")]


def online_stats(h_online: DataFrame, h: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """A9: per user of the online history, online counts and shares against offline use."""
    off = h.groupBy(*by, "user_id").agg(_n(ev.used()).alias("u2"), _n(ev.unused()).alias("u3"))
    out = online_totals(h_online, by).join(off, [*by, "user_id"], "left")
    return out.select("*", *_online_ratios()).select(*by, "user_id", *ONLINE)


# ---------------------------------------------------------------- fold-2 feature tables

def _fold2_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = folds.fold("A", 2)
    return folds.label_window(inputs.coupon_log(spark, data_dir, folds.label_hint(f)), f)


def _fold2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    f = folds.fold("A", 2)
    return folds.history(inputs.coupon_log(spark, data_dir, folds.history_hint(f)), f)


def user_features_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """27 per-customer statistics over the fold-2 history."""
    return user_stats(_fold2_history(spark, data_dir))


def merchant_features_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 per-shop statistics over the fold-2 history."""
    return merchant_stats(_fold2_history(spark, data_dir))


def coupon_features_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-coupon issue and redemption counts and redemption cadence (fold-2 history)."""
    return coupon_stats(_fold2_history(spark, data_dir))


def discount_usage_features_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per discount text: appearances, uses and non-uses in the fold-2 history."""
    return discount_stats(_fold2_history(spark, data_dir))


def user_offer_stats(x: DataFrame, h: DataFrame) -> DataFrame:
    """A2 per distinct (user, coupon, discount) of ``x``: the user's history with them."""
    keys = (x.where(ev.has_coupon() & F.col("discount_raw").isNotNull())
            .select("user_id", "coupon_id", "discount_raw").distinct())
    user = h.groupBy("user_id").agg(_n(ev.used()).alias("__u2"), _nd(F.col("coupon_id"), ev.used()).alias("__u32"))
    out = (keys.join(user, "user_id", "left")
           .join(user_coupon_stats(h), ["user_id", "coupon_id"], "left")
           .join(user_discount_stats(h), ["user_id", "discount_raw"], "left"))
    return out.select("user_id", "coupon_id", "discount_raw", "u47",
                      ratio(F.col("__u32"), F.col("u47")).alias("u33"),
                      ratio(F.col("__u2"), F.col("u47")).alias("u34"), "u41", "u42", "u43", "u44")


def user_offer_features_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's history with the coupons and discounts it received in the fold-2 window."""
    return user_offer_stats(_fold2_receipts(spark, data_dir), _fold2_history(spark, data_dir))


def pair_features(x: DataFrame, h: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """A6 on every row of ``x``: 12 user-to-merchant affinity statistics."""
    b = list(by)
    u = h.groupBy(*b, "user_id").agg(_n(ev.used()).alias("u2"), _n(ev.unused()).alias("u3"))
    out = _attach(x, {("user_id", "merchant_id"): pair_stats(h, by),
                      ("user_id", "merchant_id", "date_received"): receipt_day_stats(h, by),
                      ("user_id",): join_on(user_reach_stats(h, by), u, b + ["user_id"], "left")}, by)
    return out.select(*x.columns, *_pair_ratios())


def _pair_ratios() -> list[Column]:
    """A6 columns in order, with the ratios over the user's used (u2) and unused (u3) rows."""
    c = F.col
    return ["um1", "um2", "um3", ratio(c("um3"), c("um1")).alias("um4"),
            ratio(c("um2"), c("u3")).alias("um5"), "um6", "um7", "um8", "um9", "um10",
            ratio(c("um10"), c("um9")).alias("um11"), ratio(c("u2"), c("um9")).alias("um12")]


def user_merchant_features_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """12 customer-to-shop statistics for every receipt of the fold-2 window."""
    return pair_features(_fold2_receipts(spark, data_dir).select(*SOURCE_COLUMNS), _fold2_history(spark, data_dir))


def window_features_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distinct counts and cadence inside the fold-2 window, on every receipt."""
    out = window_stats(_fold2_receipts(spark, data_dir).select(*SOURCE_COLUMNS))
    return out.select(*SOURCE_COLUMNS, *WINDOW)


def online_features_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer online activity over the fold-2 online history, and cross-channel shares."""
    f = folds.fold("A", 2)
    h = _fold2_history(spark, data_dir)
    h_on = folds.history(inputs.web_actions(spark, data_dir, folds.history_hint(f)), f)
    return online_stats(h_on, h)


# ---------------------------------------------------------------- matrices

def with_customer_stats(x: DataFrame, h: DataFrame, by: tuple[str, ...] = (), parts: int | None = None,
                        known: DataFrame | None = None) -> DataFrame:
    """``x`` with every total over its customer's receipts and history.

    Receipts and history are dealt out by customer once.  All groups of a
    customer's rows (per coupon, shop, discount text and day) are then
    windows within that partition, so no group needs a shuffle of its own.
    ``copy`` numbers equal receipts from 1.

    Rows are narrow when they are dealt out and grow wide in their partition.
    ``parts`` sets the number of partitions, which Spark would otherwise
    choose by the narrow rows.  ``known`` may hold one row of further totals
    per customer, which its receipts get too.
    """
    past, now = F.col("_past"), ~F.col("_past")
    user = [*by, "user_id"]
    rows = (h.select(*by, *SOURCE_COLUMNS, F.lit(True).alias("_past"))
            .unionByName(x.withColumn("_past", F.lit(False)), allowMissingColumns=True))
    further = [c for c in known.columns if c not in user] if known is not None else []
    if known is not None:
        # Neither receipts nor history: no total counts these rows.
        rows = rows.unionByName(known, allowMissingColumns=True)
    rows = rows.withColumn("_day", F.when(now, F.unix_date("date_received")))
    rows = rows.repartition(parts, *user) if parts else rows.repartition(*user)

    def n(cond: Column, *keys: str) -> Column:
        return _n(cond).over(Window.partitionBy(*user, *keys))

    def earlier(*keys: str) -> Column:
        """Receipts on earlier days."""
        days = Window.partitionBy(*user, *keys).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
        return zero_if_null(_n(now).over(days))

    def first(cond: Column, key: str, order: str) -> Column:
        """True on one of the rows with ``cond`` per value of ``key``; their number is that of distinct values."""
        so_far = Window.partitionBy(*user, key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return cond & (F.count(F.when(cond, F.lit(1))).over(so_far) == 1)

    # Each sort serves all windows up to the next one.
    rows = rows.sortWithinPartitions(*user, "coupon_id", "_day").withColumns({
        "o2": n(now, "coupon_id"), "o5": earlier("coupon_id"), "o11": n(now, "coupon_id", "_day"),
        "u47": n(past & ev.has_coupon() & ev.received(), "coupon_id"),
        "_used_coupon": first(past & ev.used(), "coupon_id", "_day"),
        "_coupon": first(now & ev.has_coupon(), "coupon_id", "_day")})
    alike = ["merchant_id", "date_received", *(c for c in SOURCE_COLUMNS if c not in ("user_id", "merchant_id", "date_received"))]
    # Receipts sort before equal history rows, so their numbers start at 1.
    receipts_first = F.col("_past").asc_nulls_last()
    rows = rows.sortWithinPartitions(*user, *alike, receipts_first).withColumns({
        "copy": F.row_number().over(Window.partitionBy(*user, *alike).orderBy(receipts_first)),
        "o8": n(now, "merchant_id"), "um8": n(past & ev.received(), "merchant_id", "date_received"),
        **{name: total.over(Window.partitionBy(*user, "merchant_id")) for name, total in _pair_totals(past).items()},
        "_past_merchant": first(past, "merchant_id", "date_received"),
        "_used_merchant": first(past & ev.used(), "merchant_id", "date_received"),
        "_merchant": first(now, "merchant_id", "date_received")})
    text = past & F.col("discount_raw").isNotNull()
    rows = rows.sortWithinPartitions(*user, "discount_raw").withColumns({
        "u41": n(text, "discount_raw"), "u42": n(text & ev.used(), "discount_raw"),
        "u43": n(text & ev.unused(), "discount_raw")})
    all_rows, in_order = Window.partitionBy(*user), Window.partitionBy(*user).orderBy("_day")
    rows = rows.sortWithinPartitions(*user, "_day").withColumns({
        "o1": n(now), "o3": earlier(), "o10": n(now, "_day"),
        "o7": ev.cadence(F.col("date_received"), now, lambda total: total.over(all_rows)),
        "o9": zero_if_null(n(F.col("_merchant"))), "o12": zero_if_null(n(F.col("_coupon"))),
        "u32": n(F.col("_used_coupon")), "um9": n(F.col("_past_merchant")), "um10": n(F.col("_used_merchant")),
        **_user_totals(past, lambda total: total.over(all_rows)), **{c: F.max(c).over(all_rows) for c in further},
        "_before": F.lag("_day").over(in_order), "_after": F.lead("_day").over(in_order)})
    # Only a day's first row has another day before it, and only its last row one after it.
    same_day, day = Window.partitionBy(*user, "_day"), F.col("_day")
    rows = rows.withColumns({
        "o4": F.col("o1") - F.col("o3") - F.col("o10"), "o6": F.col("o2") - F.col("o5") - F.col("o11"),
        "o17": F.coalesce(day - F.max(F.when(F.col("_before") < day, F.col("_before"))).over(same_day), F.lit(-1)),
        "o18": F.coalesce(F.min(F.when(F.col("_after") > day, F.col("_after"))).over(same_day) - day, F.lit(-1))})
    return rows.where(now).drop(*(c for c in rows.columns if c.startswith("_")))


def offer_stats(x: DataFrame, h: DataFrame, vocabulary: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per distinct offer (shop, coupon and discount text) of ``x``: its terms, and the statistics of its parts."""
    raw = F.col("discount_raw")
    offers = x.select(*by, *OFFER).distinct().select(
        "*", disc.threshold(raw).alias("discount_rate_x"), disc.saving(raw).alias("discount_rate_y"),
        disc.price_rate(raw).alias("discount_rate"),
        F.when(raw.contains(":"), F.lit(1)).otherwise(F.lit(0)).alias("c6"))
    win = window_tables(x, by)
    return _attach(encode_discount(offers, vocabulary, out="discount_type"), {
        ("merchant_id", "coupon_id"): win[("merchant_id", "coupon_id")],
        ("discount_raw",): discount_stats(h, by),
        ("coupon_id",): coupon_stats(h, by),
        ("merchant_id",): join_on(win[("merchant_id",)], merchant_stats(h, by), [*by, "merchant_id"], "left"),
    }, by)


def fold_matrix(x: DataFrame, h: DataFrame, h_online: DataFrame, vocabulary: DataFrame,
                labelled: Column, by: tuple[str, ...] = (), keep: tuple[str, ...] = (),
                parts: int | None = None) -> DataFrame:
    """Every recipe-A feature on each row of ``x``.

    ``by`` names extra key columns (such as ``fold``) present in ``x``,
    ``h`` and ``h_online``: every statistic is grouped and joined on them
    too, so several folds are computed in the same aggregations.
    ``labelled`` says per row whether it gets a label (else NULL).  ``keep``
    may name ``copy``, which numbers equal rows from 1.  ``parts`` is that of
    :func:`with_customer_stats`.

    Receipts are shuffled while they are narrow.  Only the last join, to the
    offers, moves them with their customer's totals; ratios follow after it.
    """
    b, d, c = list(by), F.col("date_received"), F.col
    win = window_tables(x, by)
    daily = {keys: win[keys] for keys in (("coupon_id", "date_received"), ("merchant_id", "date_received"))}
    rows = with_customer_stats(_attach(x.select(*b, *SOURCE_COLUMNS), daily, by), h, by, parts, online_totals(h_online, by))
    out = join_on(rows, offer_stats(x, h, vocabulary, by), b + OFFER, "left", nullable=tuple(OFFER))
    out = out.select(
        "*", *_user_ratios(), *_online_ratios(), *[r for r in _pair_ratios() if not isinstance(r, str)],
        ratio(c("u32"), c("u47")).alias("u33"), ratio(c("u2"), c("u47")).alias("u34"), ratio(c("u42"), c("u41")).alias("u44"),
        cal.weekday_from_monday0(d).alias("weekday"), F.dayofmonth(d).alias("day"))
    out = out.na.fill(0, subset=["m2"]).na.fill(UNKNOWN_DISTANCE, subset=["distance"])
    label = F.when(labelled, ev.label_binary()).cast("int").alias("label")
    paid = F.when(labelled, c("date_paid")).alias("date_paid")
    return out.select(*b, "user_id", "merchant_id", "coupon_id", "discount_raw", "date_received", paid,
                      "discount_rate_x", "discount_rate_y", *PREDICTORS, label, *keep)


def customer_partitions(spark: SparkSession, rows: int) -> int:
    """Partitions for ``rows`` receipts and history rows: their number grows with the rows, not their size."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // CUSTOMER_ROWS))


def matrices(spark: SparkSession, data_dir: str, include_unredeemed: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """All three folds in one plan, tagged with ``fold`` (last column).

    Each log is scanned once: a row is repeated for every fold whose
    history (or label window) holds it, and each statistic is one
    aggregation keyed by fold, so the three folds share every shuffle.
    The tagged history, online history and receipts are stored once in a
    run folder of the shared work folder, and every aggregation reads
    those compact tables.

    By default a history holds purchases and rows without coupon.  With
    ``include_unredeemed`` its second range takes every row never paid, so
    the statistics on unused coupons have values.  With ``keep=("copy",)``
    equal rows of a fold are numbered from 1.
    """
    fs = folds.with_unredeemed(folds.RECIPE_A) if include_unredeemed else folds.RECIPE_A
    run = new_run_dir(spark, "recipe_a_matrices")
    log = inputs.coupon_log(spark, data_dir, folds.any_hint(fs))
    web = inputs.web_actions(spark, data_dir, folds.any_hint(fs))
    h = staged(folds.tagged(log, fs, "history").select("fold", *SOURCE_COLUMNS), run, "history")
    h_on = staged(folds.tagged(web, fs, "history").drop("ingested_at"), run, "online_history")
    labelled = folds.tagged(log, fs, "label").select("fold", *SOURCE_COLUMNS)
    offers = inputs.coupon_offers(spark, data_dir).select(
        F.lit(3).alias("fold"), *[F.lit(None).cast("date").alias(c) if c == "date_paid" else F.col(c)
                                  for c in SOURCE_COLUMNS])
    x = staged(labelled.unionByName(offers), run, "receipts")
    parts = customer_partitions(spark, h.count() + x.count())
    out = fold_matrix(x, h, h_on, inputs.discount_codes(spark, data_dir),
                      F.col("fold") != F.lit(3), by=("fold",), keep=keep, parts=parts)
    return out.select(*[c for c in out.columns if c != "fold"], "fold")


def matrix(spark: SparkSession, data_dir: str, number: int) -> DataFrame:
    """One fold's matrix: folds 1 and 2 labelled, fold 3 the offers to score."""
    return matrices(spark, data_dir).where(F.col("fold") == number).drop("fold")


def recipe_a_feature_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds 1 and 2 (training, labelled) and fold 3 (the offers), stacked with a ``fold`` tag."""
    return matrices(spark, data_dir)


def recipe_a_feature_matrices_with_unredeemed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked recipe A matrices whose histories also count coupons that were never used."""
    return matrices(spark, data_dir, include_unredeemed=True)


# ---------------------------------------------------------------- reference SQL

_HA2 = """
, h AS (SELECT * FROM clean_log WHERE date_paid BETWEEN DATE '2016-02-01' AND DATE '2016-05-15'
        OR (coupon_id IS NULL AND date_received BETWEEN DATE '2016-02-01' AND DATE '2016-04-30'))"""
_XA2 = """
, x AS (SELECT user_id, merchant_id, coupon_id, discount_raw, distance, date_received, date_paid
        FROM clean_log WHERE date_received BETWEEN DATE '2016-05-16' AND DATE '2016-06-15')"""

COUPON_FEATURES_A_SQL = CLEAN_VIEWS_SQL + _HA2 + """
, s AS (SELECT coupon_id, count(*) AS c1,
          CAST(nullif(count(*) FILTER (WHERE date_paid IS NOT NULL), 0) AS BIGINT) AS c2,
          CAST(max(date_paid) FILTER (WHERE date_paid IS NOT NULL) - min(date_paid) FILTER (WHERE date_paid IS NOT NULL) AS DOUBLE)
            / nullif(count(*) FILTER (WHERE date_paid IS NOT NULL) - 1, 0) AS c12
        FROM h WHERE coupon_id IS NOT NULL GROUP BY coupon_id)
SELECT coupon_id, c1, c2, c2 / c1 AS c3, c1 - c2 AS c4, c12 FROM s"""

DISCOUNT_USAGE_FEATURES_A_SQL = CLEAN_VIEWS_SQL + _HA2 + """
, s AS (SELECT discount_raw, count(*) AS c8,
          CAST(nullif(count(*) FILTER (WHERE coupon_id IS NOT NULL AND date_paid IS NOT NULL), 0) AS BIGINT) AS c9,
          CAST(nullif(count(*) FILTER (WHERE coupon_id IS NOT NULL AND date_paid IS NULL), 0) AS BIGINT) AS c10
        FROM h WHERE discount_raw IS NOT NULL GROUP BY discount_raw)
SELECT discount_raw, c8, c9, c10, c9 / c8 AS c11 FROM s"""

USER_OFFER_FEATURES_A_SQL = CLEAN_VIEWS_SQL + _HA2 + _XA2 + """
, k AS (SELECT DISTINCT user_id, coupon_id, discount_raw FROM x WHERE coupon_id IS NOT NULL AND discount_raw IS NOT NULL)
, r AS (SELECT k.*,
   (SELECT nullif(count(*), 0) FROM h WHERE h.user_id = k.user_id AND h.coupon_id IS NOT NULL AND h.date_paid IS NOT NULL) AS u2,
   (SELECT nullif(count(DISTINCT h.coupon_id), 0) FROM h WHERE h.user_id = k.user_id AND h.coupon_id IS NOT NULL AND h.date_paid IS NOT NULL) AS u32,
   (SELECT nullif(count(*), 0) FROM h WHERE h.user_id = k.user_id AND h.coupon_id = k.coupon_id AND h.date_received IS NOT NULL) AS u47,
   (SELECT nullif(count(*), 0) FROM h WHERE h.user_id = k.user_id AND h.discount_raw = k.discount_raw) AS u41,
   (SELECT nullif(count(*), 0) FROM h WHERE h.user_id = k.user_id AND h.discount_raw = k.discount_raw
       AND h.coupon_id IS NOT NULL AND h.date_paid IS NOT NULL) AS u42,
   (SELECT nullif(count(*), 0) FROM h WHERE h.user_id = k.user_id AND h.discount_raw = k.discount_raw
       AND h.coupon_id IS NOT NULL AND h.date_paid IS NULL) AS u43
  FROM k)
SELECT user_id, coupon_id, discount_raw, CAST(u47 AS BIGINT) AS u47, u32 / u47 AS u33, u2 / u47 AS u34,
       CAST(u41 AS BIGINT) AS u41, CAST(u42 AS BIGINT) AS u42, CAST(u43 AS BIGINT) AS u43, u42 / u41 AS u44
FROM r"""

WINDOW_FEATURES_A_SQL = CLEAN_VIEWS_SQL + _XA2 + """
SELECT user_id, merchant_id, coupon_id, discount_raw, distance, date_received, date_paid,
  count(*) OVER (PARTITION BY merchant_id, date_received) AS m5,
  (SELECT count(DISTINCT y.user_id) FROM x y WHERE y.merchant_id = x.merchant_id AND y.date_received = x.date_received) AS m6,
  count(*) OVER (PARTITION BY coupon_id, date_received) AS c5,
  count(*) OVER (PARTITION BY user_id) AS o1,
  count(*) OVER (PARTITION BY user_id, coupon_id) AS o2,
  CAST(max(date_received) OVER (PARTITION BY user_id) - min(date_received) OVER (PARTITION BY user_id) AS DOUBLE)
    / nullif(count(*) OVER (PARTITION BY user_id) - 1, 0) AS o7,
  count(*) OVER (PARTITION BY user_id, merchant_id) AS o8,
  (SELECT count(DISTINCT y.merchant_id) FROM x y WHERE y.user_id = x.user_id) AS o9,
  count(*) OVER (PARTITION BY user_id, date_received) AS o10,
  count(*) OVER (PARTITION BY user_id, coupon_id, date_received) AS o11,
  (SELECT count(DISTINCT y.coupon_id) FROM x y WHERE y.user_id = x.user_id) AS o12,
  count(*) OVER (PARTITION BY merchant_id) AS o13,
  count(*) OVER (PARTITION BY merchant_id, coupon_id) AS o14,
  (SELECT count(DISTINCT y.user_id) FROM x y WHERE y.merchant_id = x.merchant_id) AS o15,
  (SELECT count(DISTINCT y.coupon_id) FROM x y WHERE y.merchant_id = x.merchant_id) AS o16
FROM x"""

RECEIPT_SEQUENCE_FEATURES_SQL = CLEAN_VIEWS_SQL + _XA2 + """
SELECT *,
  (SELECT count(*) FROM x y WHERE y.user_id = x.user_id AND y.date_received < x.date_received) AS o3,
  (SELECT count(*) FROM x y WHERE y.user_id = x.user_id AND y.date_received > x.date_received) AS o4,
  (SELECT count(*) FROM x y WHERE y.user_id = x.user_id AND y.coupon_id IS NOT DISTINCT FROM x.coupon_id
                               AND y.date_received < x.date_received) AS o5,
  (SELECT count(*) FROM x y WHERE y.user_id = x.user_id AND y.coupon_id IS NOT DISTINCT FROM x.coupon_id
                               AND y.date_received > x.date_received) AS o6,
  coalesce((SELECT CAST(x.date_received - max(y.date_received) AS INTEGER) FROM x y
            WHERE y.user_id = x.user_id AND y.date_received < x.date_received), -1) AS o17,
  coalesce((SELECT CAST(min(y.date_received) - x.date_received AS INTEGER) FROM x y
            WHERE y.user_id = x.user_id AND y.date_received > x.date_received), -1) AS o18
FROM x"""

USER_PURCHASE_CADENCE_SQL = CLEAN_VIEWS_SQL + """
SELECT user_id,
  count(*) FILTER (WHERE coupon_id IS NULL) AS plain_purchases,
  CAST(max(date_paid) FILTER (WHERE coupon_id IS NULL) - min(date_paid) FILTER (WHERE coupon_id IS NULL) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE coupon_id IS NULL) - 1, 0) AS plain_cadence,
  count(*) FILTER (WHERE coupon_id IS NOT NULL) AS used_purchases,
  CAST(max(date_paid) FILTER (WHERE coupon_id IS NOT NULL) - min(date_paid) FILTER (WHERE coupon_id IS NOT NULL) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE coupon_id IS NOT NULL) - 1, 0) AS used_cadence
FROM clean_log WHERE date_paid IS NOT NULL GROUP BY user_id"""

ONLINE_FEATURES_A_SQL = CLEAN_VIEWS_SQL + _HA2 + """
, ho AS (SELECT * FROM clean_web WHERE date_paid BETWEEN DATE '2016-02-01' AND DATE '2016-05-15'
         OR (coupon_id IS NULL AND date_received BETWEEN DATE '2016-02-01' AND DATE '2016-04-30'))
, o AS (SELECT user_id, count(*) AS on_u1,
          CAST(nullif(count(*) FILTER (WHERE action = 0), 0) AS BIGINT) AS on_u2,
          CAST(nullif(count(*) FILTER (WHERE action = 1), 0) AS BIGINT) AS on_u4,
          CAST(nullif(count(coupon_id), 0) AS BIGINT) AS on_u6,
          CAST(nullif(count(*) FILTER (WHERE coupon_id IS NOT NULL AND date_paid IS NULL), 0) AS BIGINT) AS on_u8,
          CAST(nullif(count(*) FILTER (WHERE coupon_id IS NOT NULL AND date_paid IS NOT NULL), 0) AS BIGINT) AS on_u9
        FROM ho GROUP BY user_id)
, f AS (SELECT user_id,
          nullif(count(*) FILTER (WHERE coupon_id IS NOT NULL AND date_paid IS NOT NULL), 0) AS u2,
          nullif(count(*) FILTER (WHERE coupon_id IS NOT NULL AND date_paid IS NULL), 0) AS u3
        FROM h GROUP BY user_id)
SELECT o.user_id, on_u1, on_u2, on_u2 / on_u1 AS on_u3, on_u4, on_u4 / on_u1 AS on_u5,
  on_u6, on_u6 / on_u1 AS on_u7, on_u8, on_u9, on_u9 / nullif(on_u6, 0) AS on_u10,
  u3 / nullif(on_u8 + u3, 0) AS on_u11, u2 / nullif(on_u9 + u2, 0) AS on_u12,
  (coalesce(u2, 0) + coalesce(u3, 0)) / nullif(on_u6 + coalesce(u2, 0) + coalesce(u3, 0), 0) AS on_u13
FROM o LEFT JOIN f ON o.user_id = f.user_id"""

# History rows with their row class, redemption gap and price rate (the
# discount-terms rule: 1 - saving / threshold for "x:y", else the number).
_HA2_CLASSES = """
, hr AS (SELECT *,
          coupon_id IS NOT NULL AND date_paid IS NOT NULL AS is_used,
          coupon_id IS NOT NULL AND date_paid IS NULL AS is_unused,
          coupon_id IS NULL AND date_paid IS NOT NULL AS is_plain,
          CAST(date_paid - date_received AS INTEGER) AS gap,
          CASE WHEN len(string_split(discount_raw, ':')) = 2
                    AND TRY_CAST(string_split(discount_raw, ':')[1] AS DOUBLE) IS NOT NULL
                    AND TRY_CAST(string_split(discount_raw, ':')[2] AS DOUBLE) IS NOT NULL
               THEN CASE WHEN TRY_CAST(string_split(discount_raw, ':')[1] AS DOUBLE) <> 0
                         THEN 1 - TRY_CAST(string_split(discount_raw, ':')[2] AS DOUBLE)
                                  / TRY_CAST(string_split(discount_raw, ':')[1] AS DOUBLE) END
               WHEN NOT contains(discount_raw, ':') THEN TRY_CAST(discount_raw AS DOUBLE) END AS rate
        FROM h)"""

USER_FEATURES_A_SQL = CLEAN_VIEWS_SQL + _HA2 + _HA2_CLASSES + """
, s AS (SELECT user_id,
          nullif(count(*) FILTER (WHERE is_used), 0) AS u2,
          nullif(count(*) FILTER (WHERE is_unused), 0) AS u3,
          nullif(count(*) FILTER (WHERE is_plain), 0) AS u5,
          CAST(max(date_paid) FILTER (WHERE is_plain) - min(date_paid) FILTER (WHERE is_plain) AS DOUBLE)
            / nullif(count(*) FILTER (WHERE is_plain) - 1, 0) AS u6,
          CAST(max(date_paid) FILTER (WHERE is_used) - min(date_paid) FILTER (WHERE is_used) AS DOUBLE)
            / nullif(count(*) FILTER (WHERE is_used) - 1, 0) AS u7,
          avg(gap) FILTER (WHERE is_used) AS u10,
          nullif(count(*) FILTER (WHERE is_used AND gap <= 15), 0) AS u21,
          avg(rate) FILTER (WHERE is_used) AS u45, min(rate) FILTER (WHERE is_used) AS u27,
          max(rate) FILTER (WHERE is_used) AS u28,
          nullif(count(DISTINCT coupon_id) FILTER (WHERE is_used), 0) AS u32,
          avg(distance) FILTER (WHERE is_used) AS u35, min(distance) FILTER (WHERE is_used) AS u36,
          max(distance) FILTER (WHERE is_used) AS u37,
          nullif(count(*) FILTER (WHERE contains(discount_raw, ':')), 0) AS u48,
          nullif(count(*) FILTER (WHERE contains(discount_raw, '.')), 0) AS u49
        FROM hr GROUP BY user_id)
, t AS (SELECT *, coalesce(u2, 0) + coalesce(u3, 0) AS u1, u2 + u5 AS u25 FROM s)
SELECT user_id, u1, u2, u3, u2 / nullif(u1, 0) AS u4, u5, u6, u7, u6 / 15 AS u8, u7 / 15 AS u9,
  u10, u10 / 15 AS u11, u2 / nullif(u3, 0) AS u19, u2 / nullif(u25, 0) AS u20, u21,
  u21 / nullif(u2, 0) AS u22, u21 / nullif(u3, 0) AS u23, u21 / nullif(u1, 0) AS u24, u25,
  u27, u28, u32, u35, u36, u37, u45, u48, u49
FROM t"""

MERCHANT_FEATURES_A_SQL = CLEAN_VIEWS_SQL + _HA2 + _HA2_CLASSES + """
, s AS (SELECT merchant_id,
          nullif(count(*) FILTER (WHERE date_paid IS NOT NULL), 0) AS m0,
          nullif(count(*) FILTER (WHERE is_used), 0) AS m1,
          nullif(count(*) FILTER (WHERE date_received IS NOT NULL), 0) AS m3,
          nullif(count(*) FILTER (WHERE is_unused), 0) AS m7,
          avg(rate) FILTER (WHERE is_used) AS m8, max(rate) FILTER (WHERE is_used) AS m9,
          min(rate) FILTER (WHERE is_used) AS m10,
          nullif(count(DISTINCT user_id) FILTER (WHERE is_used), 0) AS m11,
          nullif(count(DISTINCT user_id) FILTER (WHERE date_received IS NOT NULL), 0) AS m12,
          nullif(count(DISTINCT coupon_id) FILTER (WHERE is_used), 0) AS m15,
          nullif(count(DISTINCT coupon_id) FILTER (WHERE date_received IS NOT NULL), 0) AS m18,
          CAST(max(date_paid) FILTER (WHERE is_used) - min(date_paid) FILTER (WHERE is_used) AS DOUBLE)
            / nullif(count(*) FILTER (WHERE is_used) - 1, 0) AS m20,
          avg(distance) FILTER (WHERE is_used) AS m21, min(distance) FILTER (WHERE is_used) AS m22,
          max(distance) FILTER (WHERE is_used) AS m23
        FROM hr GROUP BY merchant_id)
SELECT merchant_id, m0, m1, coalesce(m0, 0) - coalesce(m1, 0) AS m2, m3, m1 / nullif(m3, 0) AS m4, m7,
  m8, m9, m10, m11, m12, m11 / nullif(m12, 0) AS m13, m1 / nullif(m12, 0) AS m14, m15, m18,
  m15 / nullif(m18, 0) AS m19, m20, m21, m22, m23
FROM s"""

USER_MERCHANT_FEATURES_A_SQL = CLEAN_VIEWS_SQL + _HA2 + _XA2 + _HA2_CLASSES + """
, p AS (SELECT user_id, merchant_id,
          nullif(count(*) FILTER (WHERE coupon_id IS NOT NULL), 0) AS um1,
          nullif(count(*) FILTER (WHERE is_unused), 0) AS um2,
          nullif(count(*) FILTER (WHERE is_used), 0) AS um3,
          nullif(count(*) FILTER (WHERE date_paid IS NOT NULL), 0) AS um6,
          nullif(count(*) FILTER (WHERE is_plain), 0) AS um7
        FROM hr GROUP BY user_id, merchant_id)
, d AS (SELECT user_id, merchant_id, date_received, count(*) AS um8
        FROM hr WHERE date_received IS NOT NULL GROUP BY user_id, merchant_id, date_received)
, u AS (SELECT user_id,
          nullif(count(*) FILTER (WHERE is_used), 0) AS u2,
          nullif(count(*) FILTER (WHERE is_unused), 0) AS u3,
          nullif(count(DISTINCT merchant_id), 0) AS um9,
          nullif(count(DISTINCT merchant_id) FILTER (WHERE is_used), 0) AS um10
        FROM hr GROUP BY user_id)
SELECT x.user_id, x.merchant_id, x.coupon_id, x.discount_raw, x.distance, x.date_received, x.date_paid,
  um1, um2, um3, um3 / nullif(um1, 0) AS um4, um2 / nullif(u3, 0) AS um5, um6, um7, um8, um9, um10,
  um10 / nullif(um9, 0) AS um11, u2 / nullif(um9, 0) AS um12
FROM x
LEFT JOIN p ON p.user_id = x.user_id AND p.merchant_id = x.merchant_id
LEFT JOIN d ON d.user_id = x.user_id AND d.merchant_id = x.merchant_id AND d.date_received = x.date_received
LEFT JOIN u ON u.user_id = x.user_id"""
