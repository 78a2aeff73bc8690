"""Text corpus preparation for language model training: filtering, deduplication and packing.

Operators take and return DataFrames. A document table has ``doc_id`` (bigint) and ``text``
columns; some operators also read ``lang`` and ``source``. Extra columns may have any name: reports
drop them, and functions that return documents pass them through unchanged. Null text is treated as
an empty string, and empty input produces empty output.

``queries`` applies each operator to a folder of tables. Nothing else in the library depends on
this package.
"""
