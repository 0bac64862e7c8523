"""Streaming jobs that incrementally update tables as files, records, log lines and clock readings arrive.

Late data is never dropped, so none of these streams uses a watermark.
"""
