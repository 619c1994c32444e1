"""Column -> Column helpers. All are native Spark expressions, so they run inside
whole-stage code generation and never call back into Python."""
