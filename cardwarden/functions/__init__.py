"""Scalar expression builders.

Each function takes a Spark SQL string, usually a column name, and returns a Spark SQL string for
`selectExpr`, `where` or `expr`. Strings are sent to the JVM once per projection, whereas every `Column`
operator takes a dozen Py4J calls. All functions tolerate malformed input under ANSI mode and are
independent of the session time zone.
"""
