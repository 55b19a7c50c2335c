"""Tests for the corpus operators. All texts, messages and addresses in them are synthetic."""
