"""Column expressions. Each one compiles to built-in Spark functions and runs in the JVM."""
