"""Test the advertising model against a reference Poisson fit with an explicit fixed effect per listing."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from shelflens.definitions import build_sql_definition
from shelflens.operators.poisson import fit_poisson_panels
from shelflens.plans.models.advertising import run_advertising_lift
from tests.compare import run_query


def reference_ad_factor(rows):
    skus_with_sales = sorted({row["sku"] for row in rows if row["units"]})
    rows = [row for row in rows if row["sku"] in skus_with_sales]
    if not rows:
        return 1
    features = [
        [
            row["paid"] > 0,
            np.log(float(row["price"])),
            *np.eye(7)[row["crawl_date"].weekday()],
        ]
        for row in rows
    ]
    sku_dummies = np.array(
        [[row["sku"] == sku for sku in skus_with_sales] for row in rows], float
    )
    x = np.hstack([features, sku_dummies])
    y = np.array([row["units"] for row in rows])
    coefficients = np.append(
        np.zeros(9), np.log(y @ sku_dummies / sku_dummies.sum(axis=0))
    )
    penalty = np.diag(np.arange(x.shape[1]) < 9)
    for _ in range(60):
        means = np.exp(x @ coefficients)
        step = np.linalg.solve(
            x.T * means @ x + penalty, x.T @ (y - means) - penalty @ coefficients
        )
        coefficients += step / max(abs(step).max(), 1)
    return np.exp(coefficients[0])


def test_lift_matches_full_likelihood_fit(spark, mixed_dir):
    rows_by_market = defaultdict(list)
    advertised_units = defaultdict(list)
    for daily_row in run_query(
        mixed_dir, build_sql_definition("days_on_offer")
    ).to_pylist():
        market = daily_row["client_id"], daily_row["channel_id"], daily_row["category"]
        rows_by_market[market].append(daily_row)
        for brand in daily_row["brands"] if daily_row["paid"] > 0 else []:
            advertised_units[(*market, brand)].append(daily_row["units"])
    expected_factors = {
        market: reference_ad_factor(market_rows)
        for market, market_rows in rows_by_market.items()
    }

    rows = run_advertising_lift(spark, mixed_dir).collect()

    assert len(rows) == len(advertised_units) > 10
    for row in rows:
        units = advertised_units[row[:4]]
        factor = expected_factors[row[:3]]
        assert row[4:] == pytest.approx(
            (len(units), sum(units), factor, sum(units) / factor)
        )


def test_overshooting_step_is_halved_while_other_groups_have_converged(spark):
    # Nearly all units are sold on one day out of 100, so the first step is about 10x too large.
    spiky_panel = ("spiky", [1e6, *[1.0] * 99], [1.0, *[0.0] * 99])
    schema = "market string, counts array<double>, features array<double>"
    panels_df = spark.createDataFrame(
        [spiky_panel, ("flat", [5.0, 5.0], [1.0, 0.0])], schema
    )

    coefficients = {
        market: beta
        for market, (beta,) in fit_poisson_panels(
            panels_df, ["market"], size=1
        ).collect()
    }

    share = np.exp(coefficients["spiky"]) / (np.exp(coefficients["spiky"]) + 99)
    assert coefficients == pytest.approx(
        {"flat": 0, "spiky": 1e6 - (1e6 + 99) * share}, abs=1e-4
    )
    with pytest.raises(RuntimeError, match="not settled"):
        fit_poisson_panels(panels_df, ["market"], size=1, max_steps=2)
