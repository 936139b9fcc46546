"""Data profiling of raw input, before any cleaning or validation rules are applied."""
