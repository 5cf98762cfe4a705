"""Operators that prepare text, vectors, pages and mail for training language models."""
