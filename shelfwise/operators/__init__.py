"""DataFrame -> DataFrame building blocks of the load and mart jobs."""
