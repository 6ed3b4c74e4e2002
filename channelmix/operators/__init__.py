"""DataFrame-to-DataFrame operators: staging, sequencing, aggregation, marts, reports,
quality checks and latest-version merges."""
