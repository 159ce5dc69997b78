"""Structured Streaming jobs that incrementally update stored tables as input arrives.

Late data is never dropped, so none of the jobs uses a watermark. Each can be stopped at any time
and restarted on the same folder without losing or duplicating rows.
"""
