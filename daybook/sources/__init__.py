"""Readers for the study tables, and atomic table writers that tolerate interrupted jobs."""
