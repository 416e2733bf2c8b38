"""PII detection and redaction using only built-in DataFrame functions.

``candidates`` generates overlapping spans and their features, ``model`` fits gradient-boosted trees
and thresholds on annotated text such as that from ``examples``, and ``redaction`` applies them.
Each document is processed within its own row, so no shuffle is needed.
"""
