"""Operators that turn a text corpus into training data: filtering, deduplication, scoring, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in the library depends on this package.

Every operator processes full texts of any length that fits in a task, and returns an empty result for empty input.
Row-level operators return every row. Cross-document operators require an id: they drop rows with a null id and treat
rows with the same id as a single document (see ``corpus.deduplicate_by_id``).
"""
