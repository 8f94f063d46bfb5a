"""Text corpus preprocessing for language model training.

Filters: ``toxicity``, ``language_id``, ``url_rules``, ``language_model`` and ``decontamination``.
Deduplication: ``near_duplicates`` and ``repeats``. Search: ``neighbours``. Output: ``packing`` and ``token_store``.
``jobs`` applies each of them to a directory of tables.

Operators take DataFrames with an integer ``doc_id`` column and a ``text`` column, and ignore all other columns.
Those that filter or rewrite documents pass all other columns through unchanged, regardless of their names.
"""
