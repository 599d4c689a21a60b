"""End-to-end jobs that read tables, write their output under a path, and are safe to rerun."""
