"""Readers and writers: input tables, CSV exports, deliveries and stored results."""
