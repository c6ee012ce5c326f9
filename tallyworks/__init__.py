"""tallyworks: batch and streaming reports over movie, shop, session and web-log datasets.

Every report is a pure ``DataFrame -> DataFrame`` function built from native Spark
expressions, so Catalyst prunes columns, pushes filters into the scan and plans partial
(map-side) aggregation. I/O lives at the edges:

* :mod:`tallyworks.sources` reads the input tables, CSV text held in a dataset store and
  result tables.
* :mod:`tallyworks.operators` holds the reports, rankings, chart series and checks.
* :mod:`tallyworks.sinks` writes CSV folders and result tables.
* :mod:`tallyworks.plans` wires these into batch jobs (also a command-line entry point)
  and into ready-made report plans over a folder of tables.
* :mod:`tallyworks.streaming` keeps reports current over appended log and purchase files.
"""

__version__ = "0.1.0"
