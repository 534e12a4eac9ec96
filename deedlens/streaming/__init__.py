"""Structured Streaming jobs that update results incrementally as sales and corrections arrive.

Each job stores its checkpoint and tables in its own directory under ``work_dir``. When restarted
with the same directory, it resumes from the checkpoint without losing or double-counting rows.
"""
