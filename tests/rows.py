"""Small purchase tables built by the tests (all values made up)."""

from shopscope.defaults import PURCHASE_COLUMNS

SCHEMA = ", ".join(f"{n} {t}" for n, t in PURCHASE_COLUMNS)

DEFAULT = {
    "customer_id": 1, "age": 30, "gender": "Female", "item_purchased": "Scarf", "category": "Clothing",
    "purchase_amount_usd": 50, "location": "Texas", "size": "M", "color": "Teal", "season": "Winter",
    "review_rating": 4.0, "subscription_status": "No", "shipping_type": "Standard", "discount_applied": "No",
    "promo_code_used": "No", "previous_purchases": 10, "payment_method": "Cash", "frequency_of_purchases": "Monthly",
}


def purchases(spark, rows):
    """A purchase table from dicts that override the default values."""
    data = [tuple({**DEFAULT, **r}[n] for n, _ in PURCHASE_COLUMNS) for r in rows]
    return spark.createDataFrame(data, SCHEMA)


# The golden table: seven hand-checkable purchases plus an exact copy of the second.
GOLDEN = [
    dict(customer_id=1, purchase_amount_usd=100, review_rating=5.0, promo_code_used="No", previous_purchases=50, frequency_of_purchases="Weekly"),
    dict(customer_id=2, purchase_amount_usd=80, review_rating=4.0, promo_code_used="Yes", previous_purchases=40, frequency_of_purchases="Fortnightly"),
    dict(customer_id=3, purchase_amount_usd=60, review_rating=None, promo_code_used="No", previous_purchases=30, frequency_of_purchases="Bi-Weekly"),
    dict(customer_id=4, purchase_amount_usd=60, review_rating=3.5, promo_code_used="Yes", previous_purchases=20, frequency_of_purchases="Monthly"),
    dict(customer_id=5, purchase_amount_usd=40, review_rating=3.0, promo_code_used="No", previous_purchases=10, frequency_of_purchases="Quarterly"),
    dict(customer_id=6, purchase_amount_usd=20, review_rating=2.5, promo_code_used="Yes", previous_purchases=0, frequency_of_purchases="Annually"),
    dict(customer_id=7, purchase_amount_usd=90, review_rating=4.5, promo_code_used="No", previous_purchases=50, frequency_of_purchases="Every 3 Months"),
    dict(customer_id=2, purchase_amount_usd=80, review_rating=4.0, promo_code_used="Yes", previous_purchases=40, frequency_of_purchases="Fortnightly"),
]
