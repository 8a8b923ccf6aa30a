"""Ready-to-run reports and loads. Each function takes ``(spark, tables_dir)``.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``: the raw
inputs ``survey_export``, ``content``, ``question_mapping``, ``labelled_export``
and ``review_files``. Functions return DataFrames; nothing is collected except
short lists (upload ids, pivot labels) that shape the plan.
"""
