"""Text corpus preparation for language model training.

Operators take *documents*: a DataFrame with a BIGINT `doc_id` and a STRING `text`. Extra columns
never affect an operator, regardless of their names. Operators that return documents preserve
them, and operators that add columns overwrite existing columns of the same name.

Nothing else in the library imports this subpackage. Its README describes each operator.
"""
