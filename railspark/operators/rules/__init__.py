"""Integrity rules for direct writes to tickets, routes and reservations.

Each check takes a DataFrame of changes and returns every row with a rejection `reason`, which is
null for accepted changes. Each change is evaluated as of its `changed_at`. Dependent changes are
validated as if applied sequentially in `(changed_at, change_id)` order, and rejected changes have
no effect.
"""
