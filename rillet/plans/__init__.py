"""Declared flows: a source, a chain of steps and a sink, run as one Spark job."""
