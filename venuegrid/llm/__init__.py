"""Operators that prepare web text for training language models.

Each module holds one operator with its own interface and the ready-made job
over the standard tables (``documents``, ``pages``, ``labels``, ``benchmark``).
"""
