"""DataFrame operators of the risk engine, each usable with ``DataFrame.transform``."""
