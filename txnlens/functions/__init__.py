"""Row-level SQL expression builders.

Each function takes column names or SQL expressions and returns a Spark SQL expression string for
``selectExpr``, ``where`` or ``expr``. A string reaches the JVM in one call, whereas a ``Column``
needs several calls per operator, which adds up when a job plans a query per tree level.
"""
