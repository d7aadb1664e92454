"""Tests for shelfline."""
