"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Bars can arrive weeks late, and corrections later still. A watermark would drop them, and without
one Spark's state store would have to hold the full history. These jobs therefore keep their state
in tables partitioned by day, and a micro-batch shuffles and writes only rows that share its keys.
"""
