"""Batch jobs that modify a `Store`.

Each job commits all of its tables atomically in one version. Jobs are idempotent, so they can be
rerun after an interruption or on previously processed input. The outcomes of logged events,
including rejections, are recorded in the store's ledgers.
"""
