"""DataFrame operators: staging, marts, metrics, reports, checks, catalog and run analytics."""
