"""Column expressions and scalable numbering helpers shared by the operators."""
