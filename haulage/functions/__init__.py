"""Column expressions and rule-based classifiers (all JVM-side)."""
