"""Structured Streaming jobs over the delivery feed and the store lists.

These jobs accept arbitrarily late data, so none uses a watermark. State that grows with the data
is persisted in tables, not on the executors.
"""
