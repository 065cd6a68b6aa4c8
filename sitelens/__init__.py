"""sitelens: store-registry analytics on Spark for choosing where to open a business.

Subpackages: ``functions`` (column helpers), ``operators`` (DataFrame transformations),
``sources`` (readers and sinks), ``plans`` (jobs over a data folder) and ``streaming``
(Structured Streaming jobs).  ``schema`` holds shared names and lookup values and
``session`` the session helpers.
"""

__version__ = "0.1.0"
