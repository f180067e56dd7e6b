"""Text corpus preparation for language model training.

Nothing else in the library imports this package. Its operators read only the columns they
explicitly reference, so other columns can have any name.
"""
