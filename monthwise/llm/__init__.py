"""Text corpus preprocessing for language-model training.

Each operator has its own module and works on any DataFrame with the required columns. ``queries``
applies them to a directory of tables. Nothing else in the library depends on this package.
"""
