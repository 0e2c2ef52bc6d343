"""Structured Streaming jobs. Each processes all data that arrived since its last run, then stops.

Offsets and state are stored in the job's checkpoint directory, and every sink is idempotent, so
restarting after a failure at any point neither loses nor duplicates data.
"""
