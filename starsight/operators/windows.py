"""Window expressions used by the reports.

Every window in the library runs over rows that are already aggregated (one per period,
product or category), never over raw sale lines, so an unpartitioned window sees at most a
few hundred rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def _spec(order: Sequence[Column | str], partition: Sequence[Column | str] = ()):
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return w.orderBy(*order)


def cumulative(order: Sequence[Column | str], partition: Sequence[Column | str] = ()):
    """Frame from the first row through the current row's peers (the SQL default)."""
    return _spec(order, partition).rangeBetween(Window.unboundedPreceding, Window.currentRow)


def running_sum(value: Column | str, order: Sequence[Column | str],
                partition: Sequence[Column | str] = ()) -> Column:
    """Cumulative sum in ``order``; NULLs are skipped, NULL only if all so far are NULL."""
    return F.sum(value).over(cumulative(order, partition))


def running_mean(value: Column | str, order: Sequence[Column | str],
                 partition: Sequence[Column | str] = ()) -> Column:
    return F.avg(value).over(cumulative(order, partition))


def partition_mean(value: Column | str, by: Sequence[Column | str]) -> Column:
    """A group's mean repeated on each of its rows."""
    return F.avg(value).over(Window.partitionBy(*by))


def previous_value(value: Column | str, by: Sequence[Column | str],
                   order: Sequence[Column | str]) -> Column:
    """The previous row's value in ``order`` within ``by``; NULL on the first row."""
    return F.lag(value).over(Window.partitionBy(*by).orderBy(*order))


def grand_total(value: Column | str, by: Sequence[Column | str] = ()) -> Column:
    """The sum over all rows (of the group ``by``) repeated on every row."""
    return F.sum(value).over(Window.partitionBy(*by))
