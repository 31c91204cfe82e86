"""Test helpers: table builders, row comparisons, and a sequential reference model of the shop."""
