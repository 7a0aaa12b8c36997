"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with an integer key and a text column and returns a DataFrame. Keys
and texts may be NULL; each module states what a NULL, an empty text or a repeated key gives.
Columns that an operator doesn't need are ignored, so they may carry any name. ``queries`` holds
the jobs over a folder of corpus tables.
"""
