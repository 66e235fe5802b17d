"""End-to-end jobs and reports.

Every public function here takes ``(spark, data_dir)``, where ``data_dir`` holds
the input tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that
must leave files behind write them under a fresh folder of
:func:`charweave.session.new_run_dir` and return what they wrote, read back.
"""
