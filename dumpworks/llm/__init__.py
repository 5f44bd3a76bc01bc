"""Operators that prepare text, vectors and web pages for training language models.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables of a data folder. Nothing outside this
package imports it.
"""
