"""Preparing text for language-model training: scoring, cleaning, matching, packing, encoding.

Operators take DataFrames and keep their own general interface; ``queries``
applies each one to the tables of a data folder.
"""
