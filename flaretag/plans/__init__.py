"""Batch jobs that compose sources, operators and models, and write the results."""
