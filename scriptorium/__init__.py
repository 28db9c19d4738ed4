"""Spark jobs for scholarly-metadata snapshots.

The package turns DOI-registry work records and open-catalogue work records
into typed tables, classifies catalogue journal articles as research or
editorial content, and loads and writes tables under declared schemas and
write dispositions. Every job is a composition of DataFrame transformations,
so Catalyst plans the scans, shuffles and writes.

Subpackages:

- ``functions``: column rules (DOI prefixes, page counts, word counts, dates,
  JSON validity).
- ``operators``: DataFrame transformations (features, scoring, version
  resolution, nested normalisation, registry reports, graphs, labels).
- ``sources``: readers for line files, envelope documents and CSV exports, and
  the declared-schema table load.
- ``sinks``: table dispositions and file outputs.
- ``plans``: whole jobs over a folder of input tables.
- ``streaming``: the classification and counting jobs as Structured Streaming
  queries.
"""
