"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
documented otherwise, null text is treated as empty, other columns may have any name, and
empty input produces an empty result.
"""
