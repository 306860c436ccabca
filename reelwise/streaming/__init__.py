"""Structured Streaming jobs over the rating feed and incoming CSV files.

These jobs do not set a watermark. Which rows a watermark drops depends on read order, and the
results must be independent of that order. Where late data matters, it is identified from each
row's own arrival time.
"""
