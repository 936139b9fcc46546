"""Operators that prepare text, web pages and embeddings for training language models.

All operators follow the same conventions. IDs are integers and may be null or duplicated. Null text
is treated as an empty string. Operators read only the specified columns, so other input columns
can't collide with internal ones. Empty input produces an empty result with the usual schema.
"""
