"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. They select
only the columns they need, so extra columns never cause name collisions. Unless documented
otherwise, null text is treated as empty, null IDs are preserved and sort first, duplicate rows
each produce an output row, and empty input produces empty output.

Nothing else in the library imports this package.
"""
