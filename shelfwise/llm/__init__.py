"""Training-data operators: deduplication, filtering, mixing, search and tokens.

Each module holds one operator and the job that applies it to a whole table.
Operators that return documents pack the input row in one struct column named
``document``, so that no column of the input can clash with a result column.
"""
