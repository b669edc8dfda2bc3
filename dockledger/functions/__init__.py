"""Column expressions. All use Spark built-in functions and run inside the JVM.

String arguments are column names or SQL expressions; results are ``Column`` objects.
"""
