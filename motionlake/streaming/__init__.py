"""Incremental jobs over delivered lines with Structured Streaming.

Delivered files arrive as drops of line rows (``file_path``, ``line_number``,
``feed``, ``landed_at``, ``line``) in a landing folder. Every job reads that
folder with a file-stream source whose checkpoint records which drops were
read, so each drop is processed once across stops and restarts.
"""
