"""Structured Streaming jobs that incrementally update tables as files arrive.

The jobs use no watermarks, so late rows are never dropped and deduplication has no time limit.
Each job stores its progress in `checkpoint` under its `output` directory, and every write includes
the batch ID, so a restart neither loses nor duplicates rows.
"""
