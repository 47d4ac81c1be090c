"""Streaming jobs that incrementally update stored tables as files arrive in an inbox directory.

Out-of-order and arbitrarily late rows are supported. A job restarted with the same directories resumes from its
checkpoint without losing or duplicating rows.
"""
