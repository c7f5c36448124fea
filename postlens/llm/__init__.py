"""Text and vector operators for preparing training data: filtering, de-duplication, mixing,
tokenizing, language models and vector search.

Each module holds one operator; ``jobs`` applies them to the tables of a data folder.
"""
