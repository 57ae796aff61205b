"""Column expressions: every helper takes and returns ``Column`` objects, so
the work stays inside the JVM and whole-stage code generation."""
