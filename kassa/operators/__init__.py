"""DataFrame -> DataFrame operators. None of them collects or reads the clock."""
