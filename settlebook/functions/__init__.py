"""Business definitions and column expressions shared by all operators."""
