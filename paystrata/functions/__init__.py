"""Row-level expressions, returned as Spark SQL strings so that they are evaluated in the JVM."""
