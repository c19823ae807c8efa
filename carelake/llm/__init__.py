"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface and a ``*_job``
function that applies it to a folder of tables. Nothing else in the package
depends on this subpackage.
"""
