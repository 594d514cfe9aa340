"""Column expressions for calendar values.

All are built-in Spark expressions: they run in the JVM, require no shuffle, support streaming,
return null for a null date and are independent of the locale and the session time zone.
"""
