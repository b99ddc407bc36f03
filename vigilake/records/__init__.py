"""Decode security records from broker messages and report on them."""
