"""Text corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Each operator is a module of DataFrame functions; `queries` applies them to a directory of tables. Nothing
else in the library depends on this package.
"""
