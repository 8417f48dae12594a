"""Operators for preparing language-model training text.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a data folder.
"""
