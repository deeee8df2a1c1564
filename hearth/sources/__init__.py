"""Readers for the raw feeds and helpers for catalog tables."""
