"""Tests for loomstat."""
