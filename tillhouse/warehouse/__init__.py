"""Star schema setup, merges and maintenance.

Unless documented otherwise, functions here modify a ``TableStore`` without publishing it, so the
calling job decides which changes are committed together.
"""
