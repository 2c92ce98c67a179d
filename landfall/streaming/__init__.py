"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows can arrive weeks or months late and must not be dropped, so no job sets a watermark.
"""
