"""Promotion analytics: cost, performance and coupon misuse."""
