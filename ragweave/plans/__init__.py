"""Named jobs: each reads its input tables from a folder of Parquet tables
(``<tables_dir>/<name>.parquet``) and returns the result DataFrame.

The jobs compose operators from :mod:`ragweave.operators`; where a job's
result can be stated in SQL, the SQL sits beside it as a constant and the
tests compare the two.
"""
