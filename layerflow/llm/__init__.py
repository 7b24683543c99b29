"""Operators that turn a text corpus into training data for language models.

Nothing else in layerflow depends on this package. Its operators share these conventions:

- Each input row is a document, and an operator reads only the columns it specifies.
- Null text is treated as an empty string. Null ids sort last.
- Rows with the same id but different text are distinct documents.
- When an operator returns the input columns, a result column overwrites any with the same name.
- Empty input produces an empty result with the normal output schema.
"""
