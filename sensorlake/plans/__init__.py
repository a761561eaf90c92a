"""Jobs that combine operators, sources and sinks: ingest, reports, maintenance, serving."""
