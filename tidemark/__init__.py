"""tidemark: slowly changing dimensions on Spark.

Keeps Type 2 version histories of full-extract sources, builds hybrid
Type 1 / Type 2 dimensions on top of them, and runs the data checks and
reports that go with them.  Everything is a DataFrame transformation that
Spark plans and executes; the library never pulls table rows to the driver.

Layout:

* ``tidemark.functions`` -- Column builders: change hashes, version ids and
  keys, open-version markers, time-zone conversion, change tests.
* ``tidemark.sources`` -- declared schemas, table reads, sinks and the
  per-run state store used by multi-run jobs.
* ``tidemark.operators`` -- extract cleaning, history runs (first load,
  change set, merge, fused run), dimension build and refresh, checks,
  interval analytics and keyed upserts.
* ``tidemark.plans`` -- the jobs a data team schedules: listing and
  order-status history replays, dimension refreshes and reports.
* ``tidemark.streaming`` -- the same jobs fed by Structured Streaming.
"""

__version__ = "0.1.0"
