"""Streaming jobs that incrementally update a table as files arrive.

Each job processes all available data and returns the table; rerun it with the same target to
process data that has arrived since. With a trigger interval in ``every``, such as ``"1 minute"``,
it keeps running. Dimension tables are fixed when the job starts.

No job uses a watermark, because sales can arrive years late and must still be counted. State that
is bounded by the calendar lives in Spark's state store. State that grows with the data lives in the
output table itself. Each micro-batch reads the matching stored rows, appends new rows, and rewrites
a shard only to delete rows from it.
"""
