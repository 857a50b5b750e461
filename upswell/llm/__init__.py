"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and tokenization.

Document operators expect the columns ``doc_id`` and ``text``. Unless documented otherwise, they return each input row
once, with its original columns plus the result columns. A result column overwrites an input column of the same name.
Null text is treated as empty, and ids may be null or duplicated.

The rest of the library does not depend on this package.
"""
