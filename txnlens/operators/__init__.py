"""DataFrame-to-DataFrame transformations, independent of storage paths.

Columns are passed by name and interpolated into SQL expressions, so their names must be plain
identifiers. Operators that fit parameters, such as cut points, run Spark jobs eagerly when called.
"""
