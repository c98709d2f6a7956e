"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Unless documented otherwise, operators take a DataFrame with `doc_id` and `text` columns. Other columns pass through,
but an output column overwrites an input column of the same name. Nothing else in the library depends on this package.
"""
