"""Operators: each is a function ``DataFrame -> DataFrame`` usable with ``df.transform``."""
