"""Line measures, safe ratios and date helpers shared by every report.

All money stays exact decimal through aggregation. Ratios are taken in
double precision after aggregation, and a zero or NULL divisor gives NULL
instead of an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gross(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Gross line amount, quantity x unit price: decimal(21,2)."""
    return F.col(quantity) * F.col(unit_price)


def discount_amount() -> Column:
    """Discount given on a line, gross x discount: decimal(27,4); NULL with the discount."""
    return gross() * F.col("discount")


def net() -> Column:
    """Net line amount, gross x (1 - discount), unrounded: decimal(28,4); NULL with the discount."""
    return gross() * (F.lit(1) - F.col("discount"))


def line_cost(unit_cost: str = "unit_cost") -> Column:
    """Cost of a line at the product's current unit cost: decimal(21,2)."""
    return F.col("quantity") * F.col(unit_cost)


def with_line_amounts(lines: DataFrame) -> DataFrame:
    """Add total_price, discount_amount and net_price to order lines."""
    return lines.withColumns(
        {"total_price": gross(), "discount_amount": discount_amount(), "net_price": net()}
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator in double precision; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator in double precision; NULL when the divisor is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def month_start(col: str | Column) -> Column:
    """First day of the month of a date, as a DATE."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def months_before(as_of: str | dt.date, months: int) -> Column:
    """as_of minus whole calendar months; a day missing in the target month becomes its last day."""
    return F.add_months(F.lit(as_date(as_of)), -int(months))


def quarter_bounds(as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar quarter containing ``as_of``."""
    day = as_date(as_of)
    first_month = 3 * ((day.month - 1) // 3) + 1
    start = dt.date(day.year, first_month, 1)
    end_month = first_month + 2
    nxt = dt.date(day.year + (end_month == 12), end_month % 12 + 1, 1)
    return start, nxt - dt.timedelta(days=1)
