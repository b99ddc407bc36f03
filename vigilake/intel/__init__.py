"""Threat intelligence: parse fetched documents into keyed tables and analyze them."""
