"""Column expressions shared by the plans: all built-in Spark functions, so they stay
inside whole-stage code generation."""
