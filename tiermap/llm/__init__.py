"""Operators that prepare a text corpus for training language models.

All operators follow these conventions, and document any additional behavior in their docstrings:

- Empty input produces an empty result with the usual schema.
- Null text is treated as an empty string. Null IDs and duplicate rows get no special handling.
- Operators that add columns overwrite existing columns of the same name and pass all others through.
- Intermediate results are written to spark.checkpoint.dir, so jobs tolerate executor loss at any time.
"""
