"""Anomaly scoring for order lines whose values may be valid alone but are unusual in combination.

Each signal measures the frequency of a value within a context, such as a state for a postal code.
Its score is log2(count of the context's most frequent value / count of this value). A line's score
is the sum over all signals: 0 if every value is the mode, plus 1 for each halving of the odds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.cleansing.steps import cast_columns
from martwright.concurrency import map_concurrently
from martwright.layout import SOURCE_ORDER
from martwright.models.features import clamp, discount_band, magnitude_band
from martwright.operators.joins import Lookup, lookup, lookup_all
from martwright.storage.scratch import materialize, checkpoint


def compute_anomaly_scores(lines_df: DataFrame) -> DataFrame:
    """Return each line's ``anomaly_score``, ``main_signal`` and per-signal scores.

    A signal with a null context or value scores 0; the quality rules report missing values.
    """
    signals = _signal_expressions()
    signals_df = materialize(
        cast_columns(lines_df).select(
            *SOURCE_ORDER,
            *(
                context.alias(f"{name}_context")
                for name, (context, _) in signals.items()
            ),
            *(value.alias(f"{name}_value") for name, (_, value) in signals.items()),
        )
    )
    rarity_lookups = map_concurrently(
        lines_df.sparkSession,
        signals,
        lambda name: _build_rarity_lookup(signals_df, name),
    )
    scored_df = lookup_all(signals_df, rarity_lookups.values())

    total_score = sum(map(F.col, signals))
    score_structs = (
        F.struct(F.col(name).alias("bits"), F.lit(name).alias("name"))
        for name in signals
    )
    return scored_df.fillna(0.0, list(signals)).select(
        *SOURCE_ORDER,
        total_score.alias("anomaly_score"),
        F.when(total_score > 0, F.greatest(*score_structs)["name"]).alias(
            "main_signal"
        ),
        *signals,
    )


def _signal_expressions() -> dict[str, tuple[Column, Column]]:
    """Return each signal's (context, value) expressions for typed lines. Amounts are binned."""
    unit_price = F.try_divide("sales", "quantity")
    margin = clamp(F.try_divide("profit", "sales"), -4, 2)
    days_to_ship = F.datediff("ship_date", "order_date")
    discount_context = F.concat("sub_category", F.lit("@"), discount_band())
    return {
        "price_for_product": (F.col("product_id"), magnitude_band(unit_price, base=3)),
        "margin_for_discount": (discount_context, F.floor(margin * 4)),
        "quantity_for_group": (
            F.col("sub_category"),
            magnitude_band(F.col("quantity"), base=4),
        ),
        "delay_for_ship_mode": (
            F.col("ship_mode"),
            magnitude_band(days_to_ship, base=4),
        ),
        "group_for_product": (F.col("product_id"), F.col("sub_category")),
        "state_for_postal_code": (F.col("postal_code"), F.col("state")),
        "region_for_state": (F.col("state"), F.col("region")),
        "segment_for_customer": (F.col("customer_id"), F.col("segment")),
    }


def _build_rarity_lookup(signals_df: DataFrame, signal: str) -> Lookup:
    """Build a score lookup for values rarer than their context's mode; all others score 0."""
    context_col = f"{signal}_context"
    value_col = f"{signal}_value"
    counts_df = (
        signals_df.select(context_col, value_col)
        .dropna()
        .groupBy(context_col, value_col)
        .count()
    )
    mode_counts_df = counts_df.groupBy(context_col).agg(
        F.when(F.count("*") > 1, F.max("count")).alias("top")
    )
    joined_df = lookup(
        counts_df, checkpoint(mode_counts_df.dropna()), [context_col], "inner"
    )
    rare_df = joined_df.filter(F.col("count") < F.col("top"))
    scores_df = rare_df.select(
        context_col, value_col, F.log2(F.col("top") / F.col("count")).alias(signal)
    )
    return Lookup(checkpoint(scores_df), [context_col, value_col])
