"""Operators for preparing training corpora: tokens, packing, screening, near copies and vector search.

Each module holds one operator with a general interface plus a thin job
``(spark, root) -> DataFrame`` that applies it to a whole table. Nothing else
in the library depends on this package.
"""
