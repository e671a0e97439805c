"""Column expressions shared by the jobs; all are Spark built-ins, so they run
inside whole-stage code generation."""
