"""cinelake: a Spark-native film catalog and rating pipeline.

The package ingests raw movie and rating lines, cleans titles and provider
metadata, keeps normalised Parquet tables up to date through keyed merges,
backfills missing metadata for the most-rated titles first, audits table
integrity and reports on titles, genres, directors and ratings.

Layout:
    sources    reading and writing tables and raw files
    functions  column expressions (titles, provider payloads, rounding)
    operators  DataFrame-in, DataFrame-out building blocks
    plans      whole jobs over a data folder, one function per job
    streaming  Structured Streaming versions of the rating jobs
"""

__version__ = "0.1.0"
