"""Tests for the settlebook library."""
