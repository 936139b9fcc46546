"""Structured Streaming jobs that update tables incrementally as files arrive.

A line may arrive late or be redelivered months after the sale, so no watermark could safely
evict its key. Deduplication state is therefore kept in Parquet tables, published with the
results, instead of in a state store that would grow unbounded on the executors.
"""
