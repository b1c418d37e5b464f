"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators that add columns overwrite
any input column with the same name and pass all other columns through unchanged. Nothing outside
this package depends on it.
"""

from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)
