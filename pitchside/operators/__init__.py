"""DataFrame -> DataFrame building blocks of the draft."""
