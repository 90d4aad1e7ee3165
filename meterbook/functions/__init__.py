"""Column expressions for numbers, timestamps and trips, using only Spark built-in functions.

Every column operation is a JVM call. Here and in ``operators``, expressions that do not depend on
a DataFrame are therefore cached, so streaming jobs and backfills do not rebuild them repeatedly.
"""
