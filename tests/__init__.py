"""Tests for the vigilake library."""
