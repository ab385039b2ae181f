"""Forecast a year of daily check-ins per state from previous years.

Each forecast is a state-specific level times a daily profile shared by all states: a day-of-week
effect, smooth annual seasonality, and damped year-over-year growth. The profile is a Poisson
regression on the daily totals, so its input is bounded by the number of calendar days.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    lit,
    posexplode,
    to_date,
    unix_date,
)

from dinemart.models import TRAINING_CUTOFF
from dinemart.operators.activity import parse_checkin_times
from dinemart.operators.joins import lookup_join
from dinemart.operators.listing import join_restaurants
from dinemart.sources.scratch import materialize

# Half-life of the exponential decay applied to check-ins when estimating a state's level.
HALF_LIFE_DAYS = 365
SEASON_HARMONICS = 2
GROWTH_DAMPING = 0.5


def forecast_daily_checkins(
    business: DataFrame, checkin: DataFrame, year: int = TRAINING_CUTOFF.year
) -> DataFrame:
    """Return actual ``checkins`` and the ``forecast`` per ``day`` of the year for each state with prior check-ins."""
    year_start = date(year, 1, 1)
    checkin_times = parse_checkin_times(join_restaurants(checkin, business, "state"))
    by_day = checkin_times.groupBy("state", to_date("checked_at").alias("day"))
    daily_counts = materialize(by_day.agg(count("*").alias("checkins")))
    history = daily_counts.filter(col("day") < year_start)
    totals = history.groupBy("day").agg(F.sum("checkins").alias("checkins")).toArrow()
    days = totals["day"].to_numpy()
    counts = totals["checkins"].to_numpy()

    # Measure age from the latest check-in so that the weights cannot all underflow to zero.
    epoch_days = days.astype(int)
    latest_day = int(max(epoch_days, default=0))
    weighted_total = counts @ 0.5 ** ((latest_day - epoch_days) / HALF_LIFE_DAYS)
    weight = F.pow(0.5, (latest_day - unix_date("day")) / HALF_LIFE_DAYS)
    shares = history.groupBy("state").agg(
        (F.sum(weight * col("checkins")) / float(weighted_total)).alias("share")
    )

    forecasts = shares.select(
        "*",
        posexplode(lit(_forecast_totals(days, counts, year))).alias("number", "total"),
    )
    forecasts = forecasts.withColumn("day", date_add(lit(year_start), "number"))
    return lookup_join(
        forecasts, daily_counts, ["state", "day"], "left", nulls_match=True
    ).selectExpr(
        "state", "day", "zeroifnull(checkins) AS checkins", "share * total AS forecast"
    )


def _forecast_totals(days: np.ndarray, counts: np.ndarray, year: int) -> np.ndarray:
    """Forecast the year's daily check-in totals across all states from historical ``days`` and ``counts``."""
    target_year = np.datetime64(f"{year:04d}")
    years, year_idx = np.unique(days.astype("datetime64[Y]"), return_inverse=True)
    year_totals = dict(zip(years, np.bincount(year_idx, counts)))

    # Newton's method. Each year has its own level, so only the within-year distribution is fitted.
    observed = counts @ _calendar_features(days)
    coefficients = np.zeros(len(observed))
    for _ in range(25):
        gradient = observed - coefficients
        neg_hessian = np.eye(len(coefficients))
        for past_year, total in year_totals.items():
            features, daily_shares = _daily_distribution(past_year, coefficients)
            centred = features - daily_shares @ features
            gradient -= total * daily_shares @ features
            neg_hessian += total * (centred.T * daily_shares) @ centred
        step = np.linalg.solve(neg_hessian, gradient)
        coefficients += step / max(1, np.abs(step).max())

    last_total, prior_total = (year_totals.get(target_year - lag, 0) for lag in (1, 2))
    growth = (
        np.clip(last_total / prior_total if prior_total else 1, 0.5, 2)
        ** GROWTH_DAMPING
    )
    return last_total * growth * _daily_distribution(target_year, coefficients)[1]


def _daily_distribution(
    year: np.datetime64, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the calendar features and the share of annual check-ins for each day of the year."""
    features = _calendar_features(np.arange(year, year + 1, dtype="datetime64[D]"))
    rates = np.exp(features @ coefficients)
    return features, rates / rates.sum()


def _calendar_features(days: np.ndarray) -> np.ndarray:
    annual_phase = (
        2 * np.pi * (days - days.astype("datetime64[Y]")).astype(int) / 365.25
    )
    angles = np.outer(annual_phase, np.arange(1, SEASON_HARMONICS + 1))
    return np.hstack([np.eye(7)[days.astype(int) % 7], np.sin(angles), np.cos(angles)])
