"""Time-based folds: which receipts are predicted and which history describes them.

A fold pairs a *label window* X (receipts to predict) with a *history* H
(earlier rows the features summarise).  History is every row paid inside
the paid range, plus a second arm of rows received inside a range that
also satisfy an arm condition: recipe A takes rows with no coupon, recipes
B and C take rows never paid.  The calendars below are the three recipes'
presets; the functions accept any dates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemkit.functions.dates import raw_range_hint

D = dt.date

NO_COUPON = "no_coupon"
NOT_PAID = "not_paid"


@dataclass(frozen=True)
class Fold:
    recipe: str
    fold: int
    label: tuple[D, D] | None
    paid: tuple[D | None, D]
    arm: str
    arm_received: tuple[D | None, D]

    @property
    def name(self) -> str:
        return f"{self.recipe}{self.fold}"


RECIPE_A = (
    Fold("A", 1, (D(2016, 4, 16), D(2016, 5, 15)), (D(2016, 1, 1), D(2016, 4, 15)),
         NO_COUPON, (D(2016, 1, 1), D(2016, 3, 31))),
    Fold("A", 2, (D(2016, 5, 16), D(2016, 6, 15)), (D(2016, 2, 1), D(2016, 5, 15)),
         NO_COUPON, (D(2016, 2, 1), D(2016, 4, 30))),
    Fold("A", 3, None, (D(2016, 3, 16), D(2016, 6, 30)),
         NO_COUPON, (D(2016, 3, 16), D(2016, 6, 30))),
)

RECIPE_B = (
    Fold("B", 1, (D(2016, 4, 14), D(2016, 5, 14)), (D(2016, 1, 1), D(2016, 4, 13)),
         NOT_PAID, (D(2016, 1, 1), D(2016, 4, 13))),
    Fold("B", 2, (D(2016, 5, 15), D(2016, 6, 15)), (D(2016, 2, 1), D(2016, 5, 14)),
         NOT_PAID, (D(2016, 2, 1), D(2016, 5, 14))),
    Fold("B", 3, None, (D(2016, 3, 15), D(2016, 6, 30)),
         NOT_PAID, (D(2016, 3, 15), D(2016, 6, 30))),
)

RECIPE_C = (
    Fold("C", 1, (D(2016, 5, 16), D(2016, 6, 15)), (None, D(2016, 5, 15)),
         NOT_PAID, (None, D(2016, 5, 15))),
)

ALL_FOLDS = RECIPE_A + RECIPE_B + RECIPE_C


def fold(recipe: str, number: int) -> Fold:
    return next(f for f in ALL_FOLDS if f.recipe == recipe and f.fold == number)


def _between(c: Column, lo, hi) -> Column:
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def in_label_window(f: Fold) -> Column:
    return _between(F.col("date_received"), *f.label)


def in_history(f: Fold) -> Column:
    arm = F.col("coupon_id").isNull() if f.arm == NO_COUPON else F.col("date_paid").isNull()
    return _between(F.col("date_paid"), *f.paid) | (arm & _between(F.col("date_received"), *f.arm_received))


def label_hint(f: Fold) -> Column:
    """Raw-text predicate implied by :func:`in_label_window` (for scan pushdown)."""
    return raw_range_hint(F.col("date_received"), *f.label)


def history_hint(f: Fold) -> Column:
    """Raw-text predicate implied by :func:`in_history` (for scan pushdown).

    It tests dates only: a raw coupon id may be missing as the text ``null``.
    """
    return raw_range_hint(F.col("date_paid"), *f.paid) | raw_range_hint(F.col("date_received"), *f.arm_received)


def any_hint(fs) -> Column:
    """Raw-text predicate implied by the label window or history of any fold of ``fs``."""
    hints = [history_hint(f) for f in fs] + [label_hint(f) for f in fs if f.label is not None]
    return reduce(lambda a, b: a | b, hints)


def with_unredeemed(fs) -> tuple[Fold, ...]:
    """The same folds, whose histories also hold coupons that were received and never used."""
    return tuple(replace(f, arm=NOT_PAID) for f in fs)


def label_window(log: DataFrame, f: Fold) -> DataFrame:
    return log.where(in_label_window(f))


def history(log: DataFrame, f: Fold) -> DataFrame:
    return log.where(in_history(f))


def tagged(log: DataFrame, folds, role: str) -> DataFrame:
    """Rows of ``log`` once per fold of ``folds`` holding them in ``role``, with a ``fold`` column.

    ``role`` is ``"label"`` (label windows) or ``"history"``.  The matching
    fold numbers are gathered per row and exploded, so one scan serves all
    folds.
    """
    test = in_label_window if role == "label" else in_history
    tags = [F.when(test(f), F.lit(f.fold)) for f in folds if role != "label" or f.label is not None]
    matched = F.filter(F.array(*tags), lambda t: t.isNotNull())
    return log.select("*", F.explode(matched).alias("fold"))


def membership(log: DataFrame, folds=ALL_FOLDS) -> DataFrame:
    """One row per (row, recipe, fold, role) that applies; role is 'label' or 'history'.

    All tags are evaluated in one pass over the log: an array of the
    matching tags is built per row and exploded, so the log is scanned once
    however many folds there are.
    """
    tags = []
    for f in folds:
        tag = F.struct(F.lit(f.recipe).alias("recipe"), F.lit(f.fold).alias("fold"))
        if f.label is not None:
            tags.append(F.when(in_label_window(f), F.struct(tag["recipe"], tag["fold"],
                                                            F.lit("label").alias("role"))))
        tags.append(F.when(in_history(f), F.struct(tag["recipe"], tag["fold"],
                                                   F.lit("history").alias("role"))))
    matched = F.filter(F.array(*tags), lambda t: t.isNotNull())
    cols = [c for c in log.columns if c != "ingested_at"]
    return (log.select(*cols, F.explode(matched).alias("__t"))
            .select(*cols, "__t.recipe", "__t.fold", "__t.role"))
