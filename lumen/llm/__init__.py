"""Operators that clean, deduplicate, score and pack documents for training language models."""
