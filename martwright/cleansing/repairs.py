"""Rule-based repairs for discounts, countries and postal codes.

Repairs are idempotent and never change a valid value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_number
from martwright.layout import HOME_COUNTRY, POSTAL_CODE_PATTERN, SOURCE_ORDER

# Aliases of the home country, normalized to lowercase letters only.
HOME_COUNTRY_SPELLINGS = ("us", "usa", "unitedstates", "unitedstatesofamerica")


def repair_lines(lines: DataFrame) -> DataFrame:
    """Return all lines with the repairs applied. Values remain strings."""
    return lines.withColumns(
        {
            column: F.coalesce(new_value, column)
            for column, new_value in _repairs().items()
        }
    )


def repair_log(lines: DataFrame) -> DataFrame:
    """Return one row per value changed by :func:`repair_lines`, with its old and new values."""
    changes = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("old_value"),
            new_value.alias("new_value"),
        )
        for column, new_value in _repairs().items()
    ]
    return lines.select(*SOURCE_ORDER, F.inline(F.array(*changes))).dropna(
        subset="new_value"
    )


def needs_repair() -> Column:
    """Return a predicate matching the lines that :func:`repair_lines` would change."""
    return F.coalesce(*_repairs().values()).isNotNull()


def _repairs() -> dict[str, Column]:
    """Map each column to its repair expression, which is null when no repair applies."""
    return {
        "discount": _discount(),
        "country": _country(),
        "postal_code": _postal_code(),
    }


def _discount() -> Column:
    discount = parse_number("discount")
    return F.when(discount < 0, "0").when(discount > 1, "1")


def _country() -> Column:
    normalized = F.lower(F.regexp_replace("country", "[^A-Za-z]+", ""))
    is_alias = (F.col("country") != HOME_COUNTRY) & normalized.isin(
        *HOME_COUNTRY_SPELLINGS
    )
    return F.when(is_alias, HOME_COUNTRY)


def _postal_code() -> Column:
    """Fix spreadsheet artifacts: padding, a trailing ``.0``, a missing leading zero or hyphen."""
    code = F.regexp_replace(F.trim("postal_code"), r"\.0\z", "")
    code = F.regexp_replace(code, r"\A([0-9]{4})\z", "0$1")
    code = F.regexp_replace(code, r"\A([0-9]{5})([0-9]{4})\z", "$1-$2")
    is_invalid = ~F.col("postal_code").rlike(POSTAL_CODE_PATTERN)
    return F.when(is_invalid & code.rlike(POSTAL_CODE_PATTERN), code)
