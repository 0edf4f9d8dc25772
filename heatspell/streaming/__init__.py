"""Structured Streaming jobs over the live feed and arriving raw files.

Spark keeps each station's daily maxima in the query's state and appends
what changes to Parquet files through its own file sink, so a restart loses
nothing and repeats nothing.  ``tables`` turns those changes into the
current daily maxima, records, alerts and list of finished files.
"""
