"""Forecasts and other fitted models.

Each model trains only on rows before a cutoff date and returns the later actuals alongside its
predictions, so accuracy can be evaluated from the output. Predictions are rounded so that Spark's
floating-point summation order does not affect the results.
"""
