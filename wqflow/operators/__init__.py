"""DataFrame -> DataFrame operators.  Each one is a lazy, whole-table Spark transformation."""
