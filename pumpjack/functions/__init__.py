"""Column expressions shared by the marts. All use only Spark built-ins and run in the JVM."""
