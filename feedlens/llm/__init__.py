"""Operators that prepare text for training language models.

Each module is one operator; :mod:`feedlens.llm.jobs` applies them to the
tables under a folder."""
