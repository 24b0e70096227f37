"""Column expressions shared by batch and streaming operators.

Every function here returns a Spark ``Column`` built from built-in
expressions, so it runs inside whole-stage code generation.
"""
