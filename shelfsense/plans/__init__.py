"""End-to-end jobs that read inputs, combine operators, write tables and report metrics."""
