"""Tests for orderlapse."""
