"""Operators that prepare text collections for language-model training.

Each module holds one operator with its own parameters and real outputs;
``jobs`` applies the operators to the tables of a corpus folder. Nothing
outside this subpackage imports it.
"""
