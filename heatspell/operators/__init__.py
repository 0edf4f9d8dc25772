"""Table operators: plain ``DataFrame -> DataFrame`` functions.

Modules, by the shape of the data they work on:

* ``ingest``     raw fixed-width lines -> observations, and line quality
* ``series``     observations -> one daily maximum per station and day
* ``runs``       daily series -> warm runs, candidates and episode records
* ``boundaries`` run starts and ends, and intervals built from them
* ``records``    filtering, ordering, typing and validating records
* ``feed``       de-duplication and lateness of the live reading feed
* ``reports``    summaries over records and daily series
* ``requests``   validation and answering of logged range requests
* ``ordering``   a distributed global rank
* ``reshape``    renaming, keeping, dropping and adding constant columns
"""
