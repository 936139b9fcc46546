"""PII detection: ``candidates`` proposes spans, and ``detector`` selects and redacts them."""
