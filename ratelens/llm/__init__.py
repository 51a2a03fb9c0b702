"""Operators for preparing training text: duplicates, quality, languages, mixing, packing.

Each module holds one operator with its own general interface. ``queries`` applies them to
the standard tables of a folder. Nothing else in the library imports this package.
"""
