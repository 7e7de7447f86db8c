"""Operators that turn a corpus of documents into training data for language models.

A documents table has an integer ``doc_id`` and a string ``text``, both nullable. It may contain
duplicate rows and extra columns with any name. The rest of the library does not depend on this
package.
"""
