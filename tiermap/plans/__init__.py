"""Jobs and reports, organized by domain.

In each package, the modules define functions over DataFrames and paths, `queries` runs them against a
directory of input tables, and `sql/` holds the reference SQL that the tests compare results against.
"""
