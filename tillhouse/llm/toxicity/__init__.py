"""Toxicity detection: a ``label_model`` combines ``voters`` into labels for a ``classifier``."""
