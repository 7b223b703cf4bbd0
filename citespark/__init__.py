"""citespark: library analytics over scholarly catalogue records on Apache Spark.

The package turns one institution's fetched work records, the records of the
works they cite and the catalogue's journal records into the tables a research
library uses to judge subscriptions: where its authors publish, what they cite,
which departments and schools the work belongs to, and rankings of journals,
funders, publishers and subjects.

Layout:

* ``sources``   declared schemas, readers for landed records and hand-kept lookups, sinks
* ``functions`` reusable Column expressions and ranking helpers
* ``operators`` DataFrame -> DataFrame transformations, one module per subject
* ``plans``     whole jobs that read a data folder and return or write results
* ``streaming`` incremental ingest and always-current tables over landed files
"""

__version__ = "0.1.0"
