"""Business rules and forecast settings.

All literals that describe this distributor's data (which titles are not
products, which customers are not demand, how SKU codes were renumbered) live
here as plain values so that a caller can replace them without touching the
operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class BusinessRules:
    """Caller-supplied data rules used by cleaning, labels and scope."""

    # SKU family renumbering: a code starting with the old prefix is rewritten
    # to start with the new prefix (anchored, case-sensitive).
    sku_alias_prefixes: tuple[tuple[str, str], ...] = (("10990", "10008"),)

    # Title phrase renames applied to product and variant titles (case-sensitive).
    title_renames: tuple[tuple[str, str], ...] = (("ICED COFFEE", "COLD BREW COFFEE"),)

    # Global exclusions: lower-cased product titles matching this regular
    # expression are not products (taxes, fees, custom items, menus, RMAs).
    non_product_title_pattern: str = (
        r"excise|tax|fee|custom item|flavour menu|\brma\b|return variance"
    )
    # Global exclusions: SKUs ending with this suffix are sample lines.
    sample_sku_suffix: str = "-STH"
    # Global exclusions: customers whose name starts with this prefix are house accounts.
    house_customer_prefix: str = "HSE"

    # Demand-only exclusions (lower-cased titles and customer names).
    non_demand_title_pattern: str = "variety carton|tester tips|variety stand|marketing"
    non_demand_customer_pattern: str = "staff purchase|demo account"

    # Forecasting scope: brand-category keys whose category part (the text after
    # the first underscore) equals one of these, ignoring case.
    scope_categories: tuple[str, ...] = ("PODS", "DISPOSABLES", "DEVICES")
    # Optional explicit whitelist of brand-category keys (compared ignoring
    # case).  When given it replaces the category rule.
    scope_keys: tuple[str, ...] = ()

    # Suffix of separately listed variants that are merged into the base SKU.
    variant_suffix: str = "-LK"


@dataclass(frozen=True)
class ForecastSettings:
    """Forecasting, scoring and output settings."""

    holdout_weeks: int = 10
    horizon_weeks: int = 10
    min_history_weeks: int = 4
    activity_window_weeks: int = 9
    min_scored_weeks: int = 6
    fallback_model: str = "naive_4wk_avg"
    divergence_low: float = 0.25
    divergence_high: float = 0.75
    launch_weeks: int = 12
    winsor_ref_exclude_weeks: int = 2
    output_cap_multiple: float = 3.0
    input_winsor_multiple: float = 3.0
    extreme_ape_threshold: float = 0.5
    extreme_zero_week_units: float = 5.0
    scoring_max_low_stock_days: int = 3
    confidence_level: float = 0.9
    kalman_min_train_weeks: int = 8
    stock_rate_days: int = 14
    bootstrap_recent_days: int = 63
    naive_window_weeks: int = 4
    # Names of fitted models that runs leave out.
    left_out_models: tuple[str, ...] = ()
    as_of: dt.date = field(default_factory=lambda: dt.date(2025, 12, 18))

    def with_holdout(self, holdout_weeks: int) -> "ForecastSettings":
        from dataclasses import replace

        return replace(self, holdout_weeks=holdout_weeks)


NAIVE_MODEL = "naive_4wk_avg"
KALMAN_MODEL = "kalman_llt"
ARIMA_MODEL = "auto_arima"
PRETRAINED_MODEL = "exp_smoothing_pretrained"
BOOTSTRAP_MODEL = "bootstrap_weekly_avg"
