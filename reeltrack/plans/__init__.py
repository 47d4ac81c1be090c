"""Batch jobs. Each reads tables from input directories, writes to an output directory and returns what it wrote.

If an optional output directory is omitted, the job writes to a new directory under the shared checkpoint directory,
which is useful for trial runs on real input.
"""
