"""Validity rules and typed values of raw CSV lines.

A line can enter the event table when its event time is a valid zoned time,
its user id is integer text, its product and category ids are null or integer
text, and its price is null or plain decimal text. Ids are converted exactly to
BIGINT (a double would merge distinct ids above 2^53), so text such as
``12.0`` or ``2.05e+18`` is not an id. Text columns are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.timekeys import event_year, parse_event_time, us_week

# Integer text: an optional minus sign and ASCII digits; range-checked by the cast.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Plain decimal text: an optional minus sign, digits, an optional fraction; no exponent.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# Reasons a line is set aside, in the order the checks run.
REASONS = ["bad_event_time", "bad_user_id", "bad_product_id", "bad_category_id", "bad_price"]


def integer_value(text: Column | str) -> Column:
    """BIGINT of integer text; null for null, non-integer text or values outside 64 bits."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def decimal_value(text: Column | str) -> Column:
    """DOUBLE of plain decimal text; null otherwise."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def typed_values() -> dict[str, Column]:
    """Typed event columns computed from the raw text columns of the same names."""
    return {
        "event_time": parse_event_time("event_time"),
        "event_type": F.col("event_type"),
        "product_id": integer_value("product_id"),
        "category_id": integer_value("category_id"),
        "category_code": F.col("category_code"),
        "brand": F.col("brand"),
        "user_id": integer_value("user_id"),
        "price": decimal_value("price"),
        "user_session": F.col("user_session"),
    }


def invalid_reason(typed: dict[str, Column], raw: dict[str, Column]) -> Column:
    """The first failing check of a line, or null when the line is valid.

    ``typed`` and ``raw`` map column names to the typed and the raw text value.
    A nullable field fails only when its text is present but does not convert.
    """

    def failed(name: str) -> Column:
        return raw[name].isNotNull() & typed[name].isNull()

    return (
        F.when(typed["event_time"].isNull(), F.lit("bad_event_time"))
        .when(typed["user_id"].isNull(), F.lit("bad_user_id"))
        .when(failed("product_id"), F.lit("bad_product_id"))
        .when(failed("category_id"), F.lit("bad_category_id"))
        .when(failed("price"), F.lit("bad_price"))
    )


def partition_keys(ts: Column | str = "event_time") -> dict[str, Column]:
    """``year`` and ``week`` partition columns of an instant (calendar year, US week)."""
    return {"year": event_year(ts), "week": us_week(ts)}
