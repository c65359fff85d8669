"""Structured Streaming versions of the jobs.

Sources are folders where landing files (parquet line tables) arrive.  Each
job is a streaming query with its own checkpoint folder.  Running results
are kept in Spark's state store where the job is a grouped aggregate; every
micro-batch appends its updates to an update log under its batch number, so
a stop, crash or restart neither loses nor double counts a line.
"""
