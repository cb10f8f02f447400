"""Operations that prepare text collections for training language models.

Each module holds one operator over DataFrames; ``jobs`` holds the jobs that
apply them to a folder of tables.
"""
