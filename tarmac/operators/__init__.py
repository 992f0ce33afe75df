"""DataFrame -> DataFrame building blocks; they compose with ``DataFrame.transform``."""
