"""Seeded synthetic warehouses of any size, for load tests and demos.

Executors derive each row from its row number and the seed, so the output is deterministic
regardless of partitioning or task retries.
"""
