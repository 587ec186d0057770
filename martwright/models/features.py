"""Features for the profit models. Profit itself is never used as a feature.

Every feature is categorical or binned, with null as a separate level. Models are therefore trained
on one weighted row per feature combination. This gives the same fit as training on individual
lines, while each solver iteration scans a small table instead of the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = "features"

# Feature hashing needs no vocabulary, and levels not seen in training get no weight.
_HASH_BUCKETS = 1 << 16
_DISCOUNT_STEPS = 20


def feature_expressions() -> dict[str, Column]:
    """Return a string-valued expression for each feature of a typed order line."""
    product_group = F.to_json(F.array("category", "sub_category"))
    exprs = {
        "product_group": product_group,
        "discount": discount_band(),
        "group_and_discount": F.concat_ws("@", product_group, discount_band()),
        "sales": F.signum("sales") * (magnitude_band(F.abs("sales"), base=10) + 1),
        "quantity": magnitude_band(F.col("quantity"), base=3),
        "segment": F.col("segment"),
        "region": F.col("region"),
    }
    return {
        name: F.coalesce(expr.cast("string"), F.lit("?"))
        for name, expr in exprs.items()
    }


def select_features(
    lines_df: DataFrame, feature_names: Sequence[str], *passthrough_cols: str | Column
) -> DataFrame:
    """Select ``passthrough_cols`` and the named features for each line."""
    exprs = feature_expressions()
    return lines_df.select(
        *passthrough_cols, *(exprs[name].alias(name) for name in feature_names)
    )


def encode(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Hash the named features into a sparse ``features`` vector. Null values are ignored."""
    hasher = FeatureHasher(
        inputCols=list(feature_names), outputCol=FEATURES, numFeatures=_HASH_BUCKETS
    )
    return hasher.transform(df)


def discount_band() -> Column:
    """Bin the discount in 5% steps, with one overflow bin on each side of the valid range."""
    return F.rint(
        clamp(F.col("discount") * _DISCOUNT_STEPS, -1, _DISCOUNT_STEPS + 1)
    ).cast("int")


def magnitude_band(amount: Column, base: float) -> Column:
    """Return the log-scale bin ``floor(log(base, amount + 1))``, or null for negative amounts."""
    return F.floor(F.log(float(base), F.when(amount >= 0, amount + 1)))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
