"""Query plans over a folder of tables, one function per query.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir/<table>.parquet`` and returns a DataFrame; jobs that deliver
results (files, topics, an index) write them below the session's checkpoint
folder and return what was delivered.
"""
