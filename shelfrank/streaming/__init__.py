"""Structured Streaming jobs that incrementally update tables as log files arrive.

Late events can affect any earlier date, so no job drops rows by event time. Long-lived state is
stored in date-partitioned tables rather than executor state, which would grow without bound.
Each micro-batch touches only the affected partitions. Results are independent of file order,
batch boundaries and restarts.
"""
