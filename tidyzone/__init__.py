"""tidyzone: turn a retail data lake of messy delimited files into a clean, queryable warehouse.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's own
functions, so Catalyst can push filters and projections into the scans and plan the
shuffles.  The layers are:

* ``tidyzone.sources``   - finding, reading and writing lake files (CSV, Parquet).
* ``tidyzone.functions`` - column expressions that parse raw text safely.
* ``tidyzone.operators`` - profiling, cleaning, statistics and data-quality operators.
* ``tidyzone.plans``     - the retail table specs and the whole jobs and reports.
* ``tidyzone.streaming`` - Structured Streaming versions of the sales loads.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
