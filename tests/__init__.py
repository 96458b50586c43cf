"""Tests for the draftlake library."""
