"""Jobs that write tables: initial loads, merges, repairs and extracts.

Each job takes a ``target`` directory and returns a DataFrame read back from its output. Without a
target, it writes to a new directory under ``spark.checkpoint.dir``.
"""
