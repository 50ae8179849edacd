"""Intermediate results of the report pipeline, exposed as cohort-wide tables.

When a participant questions a reported value, these tables show its lineage: which rows were
selected, how they were aggregated, and how the result was formatted.
"""
