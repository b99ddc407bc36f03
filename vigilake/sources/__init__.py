"""Readers for datasets, individual export files and landing folders."""
