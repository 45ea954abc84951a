"""Operations of a training-data pipeline: filtering, de-duplication, tokenising and packing.

Each module holds one operator. Its general function takes and returns DataFrames; a thin
query function of (spark, data_dir) applies it to a whole table.
"""
