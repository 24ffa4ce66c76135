"""Business constants of the segmentation workload, kept in one place.

Operators take these as default arguments so that other mappings and
thresholds can be passed in without touching the code.
"""

from __future__ import annotations

# The 50 US state names, as written in the purchase exports, and their
# two-letter USPS codes.  Anything else (DC, territories, other spellings)
# maps to null.
STATE_CODES: dict[str, str] = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR",
    "California": "CA", "Colorado": "CO", "Connecticut": "CT", "Delaware": "DE",
    "Florida": "FL", "Georgia": "GA", "Hawaii": "HI", "Idaho": "ID",
    "Illinois": "IL", "Indiana": "IN", "Iowa": "IA", "Kansas": "KS",
    "Kentucky": "KY", "Louisiana": "LA", "Maine": "ME", "Maryland": "MD",
    "Massachusetts": "MA", "Michigan": "MI", "Minnesota": "MN", "Mississippi": "MS",
    "Missouri": "MO", "Montana": "MT", "Nebraska": "NE", "Nevada": "NV",
    "New Hampshire": "NH", "New Jersey": "NJ", "New Mexico": "NM", "New York": "NY",
    "North Carolina": "NC", "North Dakota": "ND", "Ohio": "OH", "Oklahoma": "OK",
    "Oregon": "OR", "Pennsylvania": "PA", "Rhode Island": "RI", "South Carolina": "SC",
    "South Dakota": "SD", "Tennessee": "TN", "Texas": "TX", "Utah": "UT",
    "Vermont": "VT", "Virginia": "VA", "Washington": "WA", "West Virginia": "WV",
    "Wisconsin": "WI", "Wyoming": "WY",
}

# Purchase-frequency labels and the number of purchases per year each one
# stands for.  Unlisted labels map to null.
ANNUAL_PURCHASES: dict[str, int] = {
    "Weekly": 52,
    "Fortnightly": 26,
    "Bi-Weekly": 26,
    "Monthly": 12,
    "Quarterly": 4,
    "Every 3 Months": 4,
    "Annually": 1,
}

# Value tiers, lowest first, and the composite quantiles that separate them.
TIER_LABELS: tuple[str, str, str] = ("Low", "Mid", "High")
TIER_PROBS: tuple[float, float] = (0.33, 0.66)

# The 18 input columns of the purchase export, in export order, and their types.
PURCHASE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("customer_id", "bigint"),
    ("age", "bigint"),
    ("gender", "string"),
    ("item_purchased", "string"),
    ("category", "string"),
    ("purchase_amount_usd", "bigint"),
    ("location", "string"),
    ("size", "string"),
    ("color", "string"),
    ("season", "string"),
    ("review_rating", "double"),
    ("subscription_status", "string"),
    ("shipping_type", "string"),
    ("discount_applied", "string"),
    ("promo_code_used", "string"),
    ("previous_purchases", "bigint"),
    ("payment_method", "string"),
    ("frequency_of_purchases", "string"),
)

# The input columns that the derived columns depend on.
DERIVED_FROM: tuple[str, ...] = (
    "purchase_amount_usd", "location", "review_rating", "subscription_status",
    "promo_code_used", "previous_purchases", "frequency_of_purchases",
)

# The 17 columns of the exported customer feature table, in order.
FEATURE_COLUMNS: tuple[str, ...] = (
    "customer_id", "promo_dependency_score", "is_promo_dependent",
    "purchase_freq_numeric", "estimated_clv_proxy", "value_composite",
    "value_tier", "tenure_score", "spend_score", "satisfaction_score",
    "loyalty_score_value", "frequency_score", "promo_independence",
    "loyalty_score_behavior", "satisfaction_flag", "is_subscriber",
    "customer_segment",
)

# The 18 derived columns the enrichment appends, in order.
DERIVED_COLUMNS: tuple[str, ...] = (
    "review_rating_was_null", "state_abbrev", "promo_dependency_score",
    "is_promo_dependent", "purchase_freq_numeric", "estimated_clv_proxy",
    "value_composite", "value_tier", "satisfaction_flag", "is_subscriber",
    "tenure_score", "spend_score", "satisfaction_score", "loyalty_score_value",
    "frequency_score", "promo_independence", "loyalty_score_behavior",
    "customer_segment",
)

# Report thresholds.
GEO_MIN_ROWS = 5
GEO_TOP_K = 15
GEO_HIGH_SPEND, GEO_HIGH_PROMO = 64.0, 45.0
GEO_MODERATE_SPEND, GEO_MODERATE_PROMO = 58.0, 52.0
RETENTION_THRESHOLD = 25.5
SUNSET_SEGMENT = "High-Value Promo-Dependent"
SUNSET_TOP_K = 15

# Values of the exports' Yes/No flags that count as "yes".
YES = "Yes"
