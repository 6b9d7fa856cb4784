"""Prepare text corpora for language-model training: filtering, deduplication and token output.

Operators take DataFrames and read only their documented columns, so extra columns never cause name
collisions. Empty input produces an empty result. Unless stated otherwise, a word is a maximal run
of characters other than ASCII whitespace (space and U+0009 to U+000D).

Nothing else in the library depends on this package.
"""
