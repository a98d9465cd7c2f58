"""Column expressions that stay inside the JVM and whole-stage code generation."""
