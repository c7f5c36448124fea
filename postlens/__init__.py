"""postlens: channel-post analytics on Spark.

Posts exported from public message channels, the JSON lake they are kept in,
their images and the object detector's output are turned into a star schema
(staging, channel and date dimensions, message and image-detection facts) and
answered by reports, all as DataFrame functions that Catalyst plans.

Layout:
    sources    readers and writers of the inputs (tables, lake files, images, CSV)
    functions  column expressions shared by operators (terms, keys, times, slugs)
    operators  DataFrame-in, DataFrame-out building blocks
    plans      jobs that read a data folder and compose operators
    streaming  Structured Streaming versions of the incremental jobs
"""

__all__ = ["session"]
