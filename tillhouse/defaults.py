"""Default date arguments for the built-in queries."""

from datetime import date

RUN_DATE = date(2021, 3, 22)
OPEN_MONTH = date(2021, 3, 1)
LAST_CLOSED_DAY = date(2021, 2, 28)
LAST_LOADED_DAY = date(2021, 3, 21)
SOURCE_RETENTION_START = date(2021, 2, 22)

FIRST_REPORTED_DAY = date(2021, 1, 1)
LAST_REPORTED_DAY = date(2021, 2, 28)
FORECAST_WEEK = date(2021, 3, 8)
