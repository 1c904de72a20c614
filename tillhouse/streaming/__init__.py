"""Structured Streaming jobs that apply intraday updates to stored tables.

Rows can arrive weeks late or be redelivered at any time, and none may be dropped or double counted,
so a watermark cannot bound the state store. Most jobs therefore keep their state in Parquet tables
and read only the days and ranges that a micro-batch affects. The state store is used by the two
jobs whose state cannot be partitioned by date.
"""
