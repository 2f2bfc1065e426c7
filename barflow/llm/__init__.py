"""Text corpus preparation for language-model training: extraction, filtering, deduplication, tokenization and packing.

Operators take DataFrames and select only the columns they need, so extra columns never collide with internal ones.
`queries` runs each operator against a data directory. Nothing else in barflow depends on this subpackage.
"""
