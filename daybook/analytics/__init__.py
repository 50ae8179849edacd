"""Cohort-wide analyses of engagement, outcomes and activities."""
