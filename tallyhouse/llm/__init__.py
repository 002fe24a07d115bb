"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with `doc_id` and `text`, and reads no other column unless
documented. Extra columns therefore never affect the result, regardless of their names.
"""
