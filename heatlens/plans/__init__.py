"""Ready-made queries over a folder of Parquet tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Jobs that write (stores, quarantine,
text output, streams) put their files in a new folder under the session's
checkpoint directory and return what they wrote, read back.
"""
