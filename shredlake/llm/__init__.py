"""Operations that prepare text, vectors and transcripts for training language models.

Each module holds one operation with a general interface over DataFrames; ``jobs`` applies
them to stored tables.  Nothing else in the library imports this package.
"""
