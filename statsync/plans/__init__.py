"""The jobs. Each public ``(spark, data_dir, ...)`` function reads the raw tables under
``data_dir`` and returns its report as a lazy DataFrame; the ``DataFrame`` functions
beside them hold the logic and can be applied to any table of the same shape."""
