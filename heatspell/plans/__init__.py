"""End-to-end jobs.

Each job function takes ``(spark, tables_dir)`` (plus optional parameters),
reads the named tables it needs from ``tables_dir`` and returns a lazy
DataFrame.  Jobs that write (archives, quarantine tables, exports) take their
output folder as an argument, or use a fresh folder under the session's
checkpoint directory when none is given.
"""
