"""Tillhouse: a retail sales warehouse on PySpark, from raw invoice lines to business reports."""
