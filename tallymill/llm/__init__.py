"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Both are
nullable and duplicate rows are allowed; each operator documents how it handles these cases. Extra
columns do not affect an operator, and added columns overwrite existing ones with the same name.
Empty input produces empty output.
"""
