"""Building blocks for the reference SQL (DuckDB dialect) that tests compare jobs against."""

from __future__ import annotations


def whole_int(c: str, sql_type: str = "INTEGER") -> str:
    """Text as a whole number after trimming white space, else NULL."""
    return f"TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS {sql_type})"


def ymd_date(c: str) -> str:
    """Text as a valid year-month-day date, else NULL."""
    return f"TRY_CAST(regexp_extract({c}, '^\\s*([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})\\s*$', 1) AS DATE)"


def decimal_number(c: str) -> str:
    return (f"TRY_CAST(regexp_extract({c}, "
            f"'^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)\\s*$', 1) AS DOUBLE)")


REVIEW_TEXT_COLUMNS = (
    "marketplace, customer_id, review_id, product_id, product_parent, product_title, "
    "product_category, star_rating, helpful_votes, total_votes, vine, verified_purchase, "
    "review_headline, review_body, purchase_date"
)

# Silver rows over the bronze and customer tables: verified purchases of known customers.
SILVER_ROWS_SQL = """
SELECT b.marketplace, b.customer_id, b.review_id, b.product_id, b.product_parent,
       b.product_title, b.product_category, b.star_rating, b.helpful_votes, b.total_votes,
       b.vine, b.verified_purchase, b.review_headline, b.review_body, b.purchase_date,
       b.review_timestamp, c.customer_name, c.gender, c.date_of_birth, c.city, c.state
FROM bronze_reviews b JOIN customer_file c ON b.customer_id = c.customer_id
WHERE b.verified_purchase = 'Y'
"""

# Silver rows that a 10-second watermark has finalized.
FINALIZED_SILVER_SQL = f"""
SELECT * FROM ({SILVER_ROWS_SQL}) s
WHERE s.review_timestamp <= (SELECT max(review_timestamp) FROM ({SILVER_ROWS_SQL}) m)
                            - INTERVAL 10 SECOND
"""
