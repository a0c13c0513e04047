"""Batch jobs that read from input paths and write to output paths.

Each job validates its inputs before writing, is safe to rerun after an interruption, and returns
its main result as persisted. Jobs with multiple outputs write them as named tables under `output`.
"""
