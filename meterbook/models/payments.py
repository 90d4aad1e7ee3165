"""Imputation of missing payment data: cash tips and the payment method of unmapped codes."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.numbers import cents
from meterbook.models.factors import (
    Factors,
    add_effects,
    explode_factor_levels,
    join_factor_level,
    aggregate_by_level,
    overall,
)
from meterbook.operators.percentiles import exact_percentiles
from meterbook.schemas import CARD, CASH
from meterbook.session import materialize

# A group gets its own tip rate once its card fares total at least this many cents.
_MAX_TRUSTED_FARE_CENTS = 200_000

# Pseudo-count of trips that shrinks each level's card share toward the overall share.
_PRIOR_TRIPS = 20


def _tip_group_keys() -> list[Column | str]:
    return ["taxi_type", F.floor(F.log2(F.col("fare_amount") + 1))]


@dataclass(frozen=True)
class TipModel:
    """Model of the tip as a percentage of the fare, by fleet and fare bucket.

    Each rate is the fare-weighted median, which minimizes the absolute error of the tip amount.
    """

    overall_rate: float
    rates: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> TipModel:
        """Fit the model in a single pass on trips labelled as card, the only ones with reliable tips."""
        card_trips = trips.filter(
            (F.col("payment_type_name") == CARD) & (F.col("fare_amount") > 0)
        )
        stacked = explode_factor_levels(
            card_trips, {"kind": _tip_group_keys()}, "tip_rate_pct", "fare_amount"
        )
        medians = materialize(
            exact_percentiles(
                stacked,
                ["factor", "level"],
                "tip_rate_pct",
                [50],
                weight=cents("fare_amount"),
            ),
            "tip-rates",
        )
        rates = medians.filter(F.col("n") >= _MAX_TRUSTED_FARE_CENTS).select(
            "factor", "level", F.col("p50").alias("rate")
        )
        global_stats = overall(medians)
        return cls(global_stats["p50"] if global_stats else 0.0, rates)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_tip`` without using the trip's tip or total amount."""
        tip = F.col("fare_amount") * F.coalesce("rate", F.lit(self.overall_rate)) / 100
        return (
            join_factor_level(trips, self.rates, "kind", _tip_group_keys())
            .withColumn("predicted_tip", tip)
            .drop("rate")
        )


def _card_factors() -> Factors:
    return {
        "tipping": [
            F.col("tip_amount") > 0,
            (F.col("tip_amount") > 0) | (F.col("fare_amount") > 0),
        ],
        "fleet": ["taxi_type"],
        "pickup": ["pickup_location_id"],
    }


@dataclass(frozen=True)
class CardModel:
    """Naive Bayes classifier for card vs. cash, based on tipping, fleet and pickup location.

    Meters record card tips but rarely cash tips, so tipping is the strongest feature.
    """

    prior_log_odds: float
    effects: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> CardModel:
        """Fit the model in a single pass on trips labelled as cash or card."""
        label = F.col("payment_type_name")
        sums = aggregate_by_level(
            trips.filter(label.isin(CASH, CARD)),
            _card_factors(),
            card=(label == CARD).cast("int"),
        )
        total = overall(sums) or {"card": 0, "n": 0}
        card_share = (total["card"] + 1) / (total["n"] + 2)
        prior = math.log(card_share / (1 - card_share))
        card_count = F.col("card") + _PRIOR_TRIPS * card_share
        cash_count = F.col("n") - F.col("card") + _PRIOR_TRIPS * (1 - card_share)
        return cls(
            prior,
            sums.select(
                "factor",
                "level",
                (F.log(card_count / cash_count) - prior).alias("effect"),
            ),
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``card_probability`` without using the trip's payment code or label."""
        probability = 1 / (1 + F.exp(-self.prior_log_odds - F.col("effects")))
        return (
            add_effects(trips, _card_factors(), self.effects)
            .withColumn("card_probability", probability)
            .drop("effects")
        )
