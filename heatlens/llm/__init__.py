"""Operators that prepare documents for training a language model.

Each module holds one operator over a table of documents or pages; ``queries``
applies them to a folder of tables.
"""
