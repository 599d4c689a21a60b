"""Row-level column functions.

Most functions here take column names and return a `Column`, or a dict of named columns for
`DataFrame.withColumns`. `html`, `similarity` and `vectors` also contain small helpers that
run on Arrow batches, where Spark has no built-in function.
"""
