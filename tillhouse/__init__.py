"""A Spark data warehouse for a retail chain's receipts, coupons and foot traffic."""
