"""End-to-end jobs. Each public job is a function of ``(spark, data_dir)``.

``data_dir`` is the folder holding the stored tables (see
``wattlens.sources.tables``). Jobs return a lazy DataFrame; jobs that also
produce side tables write them when given an output folder.
"""
