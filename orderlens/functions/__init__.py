"""Column expressions: pure ``pyspark.sql.functions`` building blocks.

Nothing here runs Python per row; every helper returns a ``Column`` that
Spark evaluates in the JVM.
"""
