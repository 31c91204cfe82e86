"""Settle seat hold and purchase requests.

Requests are processed in parallel, with the same result as processing them sequentially in
`(requested_at, request_id)` order. Each request uses `requested_at` as the current time, and a
rejected request has no side effects.
"""
