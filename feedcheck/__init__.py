"""feedcheck: metadata-driven validation and loading of delivered billing files on Spark.

Layouts, rules and load specs are ordinary tables. The library turns them into Spark
plans that check whole landing areas at once: file format, encoding and header checks,
one-pass row rules, key checks, grouped reports, SQL transforms and loads.

Sub-packages:

- ``functions``: Column builders for row rules, line decoding and field splitting.
- ``sources``: readers for the catalogue, queue, delivered lines, workbooks, JDBC and snapshots.
- ``operators``: DataFrame-to-DataFrame steps (catalogue joins, rules, keys, reports, projections).
- ``plans``: compositions that run a batch end to end (validate, report, transform, load).
- ``sinks``: writers for findings, snapshots, file tables and JDBC targets.
- ``streaming``: incremental intake of newly landed files and running counts.
"""

__version__ = "0.1.0"
