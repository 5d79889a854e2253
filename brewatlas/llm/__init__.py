"""Operators that preprocess text for training language models. Nothing else in the library depends on them.

Unless documented otherwise, an operator takes a DataFrame with an integer `doc_id` and a string `text`, and returns one
output row per input row:

- A null text counts as zero words and zero bytes, and stays null. Texts are never truncated.
- An empty input gives an empty result with the same output schema.
- Other columns pass through. An input column with the same name as a result column is overwritten.
"""
