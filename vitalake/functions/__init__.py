"""Column-expression helpers. All are built from Spark built-ins, so they stay
inside whole-stage code generation and never call back into Python."""
