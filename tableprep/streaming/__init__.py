"""Incremental versions of the jobs on Structured Streaming.

Every query keeps its progress and state in a checkpoint folder and writes
through an exactly-once sink, so a query stopped and restarted on the same
checkpoint produces the same final result as one uninterrupted run.
"""
