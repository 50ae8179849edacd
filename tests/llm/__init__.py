"""Tests for the corpus operators. All texts, insults and notices in them are synthetic."""
