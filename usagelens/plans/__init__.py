"""Jobs over a data folder: each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

Parameters such as the report date default to values inside the tables' span, so
every job also runs with just the session and the folder.
"""
