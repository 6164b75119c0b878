"""Streaming jobs that incrementally update stored tables as files arrive.

Files can arrive days late and must still be processed, so no job drops rows by watermark. Windowed counts are
kept in Spark's state store. Per-observation state is kept in date-partitioned tables instead, and each
micro-batch reads only the partitions it affects.
"""
