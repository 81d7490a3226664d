"""Tests for the storemart library."""
