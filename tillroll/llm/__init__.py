"""Operators that prepare text for language-model training, and the jobs that run them.

Nothing outside this subpackage imports it.
"""
