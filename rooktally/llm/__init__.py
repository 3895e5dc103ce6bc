"""Operators that turn raw web text into training data for language models.

All operators follow the same conventions. A document is a row with an integer ``doc_id`` and a
``text`` column, and null text is treated as an empty string. Operators that add columns overwrite
existing columns of the same name and preserve all others. Nothing else in the library imports this
package.
"""
