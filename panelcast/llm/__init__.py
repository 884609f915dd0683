"""Text corpus preparation for language-model training: filtering, redaction, packing, sharding.

Each operator is a DataFrame transformation in its own module. ``queries`` applies them to a
directory of tables. Nothing else in the library depends on this package.
"""
