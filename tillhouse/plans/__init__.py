"""Extract, transform and load jobs, run individually or chained into the daily pipeline.

Tasks exchange a ``TableStore`` and a few row counts, never the rows themselves.
"""
