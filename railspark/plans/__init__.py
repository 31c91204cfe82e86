"""Query plan utilities for handling executor loss and data skew on large clusters."""
