"""Whole jobs.  Each public job takes ``(spark, tables_dir)``, reads the raw
tables it needs from ``tables_dir``, writes its outputs under a fresh folder
in the shared checkpoint folder, and returns its main result as a DataFrame.
"""
