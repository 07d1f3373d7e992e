"""fleetscope: observability and audit analytics for fleets of distributed SQL databases.

Every analysis is a ``DataFrame -> DataFrame`` function over telemetry and
catalogs collected from many clusters (``cluster`` is always a column).  The
package is organised as:

* ``fleetscope.sources``   - declared schemas, table readers, snapshot store,
  ingestion of raw files and raw documents.
* ``fleetscope.functions`` - reusable column expressions (rounding, units,
  address parsing, de-duplication).
* ``fleetscope.operators`` - the analyses: workload, locks, hosts, catalog,
  reconciliation (diff), placement, storage, retention and report tables.
* ``fleetscope.plans``     - runnable jobs of ``(spark, root)`` that read the
  tables under ``root`` and apply the operators with their default parameters,
  plus the composite health-check and replica-audit jobs.
* ``fleetscope.streaming`` - Structured Streaming versions of the snapshot
  archiver, metric rollup, lock-root stability and write-burst detection.

Nothing here acts on a live system: where an operational tool would kill a
session, delete a file or compact a region, the operators return a plan table.
"""

__version__ = "0.1.0"
