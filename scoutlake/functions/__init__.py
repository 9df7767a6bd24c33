"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they run inside the JVM and whole-stage code generation."""
