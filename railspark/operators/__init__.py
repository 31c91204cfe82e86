"""The shop's business logic as DataFrame transformations.

Operators never modify a table or read the wall clock. `railspark.jobs` persists their
results.
"""
