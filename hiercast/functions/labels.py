"""Series labels of the product hierarchy and small arithmetic helpers.

Labels are ``total``, ``class_<class>`` and ``class_<class>-item_<item_nbr>``
with plain decimal integers. Membership is always decided on the parsed key
values, never by prefix, so ``class_30`` does not own ``class_3008-item_5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "total"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_label(class_col: str | Column) -> Column:
    """``class_<class>``."""
    return F.concat(F.lit("class_"), _col(class_col).cast("string"))


def item_label(class_col: str | Column, item_col: str | Column) -> Column:
    """``class_<class>-item_<item_nbr>``."""
    return F.concat(F.lit("class_"), _col(class_col).cast("string"),
                    F.lit("-item_"), _col(item_col).cast("string"))


def tier_of_label(level: str | Column) -> Column:
    """'total' for the label total, 'item' when the label contains 'item', else 'class'."""
    lv = _col(level)
    return (F.when(lv == F.lit(TOTAL), F.lit("total"))
            .when(lv.contains("item"), F.lit("item"))
            .otherwise(F.lit("class")))


def class_of_label(level: str | Column) -> Column:
    """The class code of a class or item label as an int, null for other labels."""
    code = F.regexp_extract(_col(level), r"^class_(\d+)(-item_\d+)?$", 1)
    return F.when(code != "", code.cast("int"))


def item_of_label(level: str | Column) -> Column:
    """The item number of an item label as a bigint, null for other labels."""
    code = F.regexp_extract(_col(level), r"^class_\d+-item_(\d+)$", 1)
    return F.when(code != "", code.cast("bigint"))


def residual(actual: str | Column, predicted: str | Column) -> Column:
    """Actual minus prediction."""
    return _col(actual) - _col(predicted)
