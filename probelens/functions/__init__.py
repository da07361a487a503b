"""Column expressions shared by the operators: byte access, text and time codecs."""
