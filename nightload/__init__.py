"""nightload: incremental warehouse loading, auditing and data-quality jobs on PySpark.

The package is organised by role:

- ``sources``   reading and writing tables and delimited feed files
- ``functions`` column expressions (parsing, text folding, bands, dates) and
                scalable numbering / running-sum helpers
- ``operators`` DataFrame -> DataFrame building blocks (sales load, customer
                upsert, change capture, audit trails, validation, profiling, sampling)
- ``plans``     the warehouse jobs that compose operators over a folder of tables
- ``streaming`` Structured Streaming versions of the recurring jobs
"""

from nightload.run import RunInfo, DEFAULT_RUN

__all__ = ["RunInfo", "DEFAULT_RUN"]
