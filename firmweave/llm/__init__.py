"""Jobs that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Its operators take a DataFrame of documents with ``doc_id`` and
``text``. Rows with duplicate ids are distinguished by text checksum, so one row's matches are never applied to another.
"""
