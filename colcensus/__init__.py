"""colcensus: profiling of uploaded delimited files, word counts of uploaded text,
device reports and job tracking, all as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - readers for upload tables, raw text/delimited/CSV files and the
                  service's event logs.
* ``functions`` - Column-level building blocks (field splitting, tokens, routes,
                  URL decoding, quote-aware CSV parsing).
* ``operators`` - DataFrame-to-DataFrame operators (profiles, word counts, device
                  reports, job-state folds, web-log reports, sketches, graphs).
* ``sinks``     - JSON renderers and the keyed result store.
* ``plans``     - end-to-end jobs over a folder of tables, one function per job.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
