"""Reports, rankings, chart series, conformance and cross-report checks."""
