"""Structured Streaming jobs that incrementally update stored tables.

Results and corrections can arrive months late, so no job sets a watermark and late data is never
dropped. Every job resumes from its checkpoint without losing or duplicating rows.
"""
