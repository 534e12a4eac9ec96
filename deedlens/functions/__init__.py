"""Column expressions and small array routines used by the operators."""
