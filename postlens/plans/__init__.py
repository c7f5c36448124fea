"""Jobs: each reads a data folder (one Parquet file per input table) and composes
operators into one lazy DataFrame with a fixed set of columns."""
