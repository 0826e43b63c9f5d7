"""Column expressions built from Spark's own functions, so every one stays
inside whole-stage code generation."""
