"""Declared schemas of the telemetry and catalog tables.

Nothing is inferred: every reader applies one of these, so a drifting file
fails loudly instead of changing a column's type.  Times are ``timestamp``
values meaning UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "map<string,string>": MapType(StringType(), StringType()),
}


def columns(spec: str) -> StructType:
    """Schema from ``"name type, name type, ..."`` using the column types of these tables."""
    fields = []
    for part in spec.split(", "):
        name, typ = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[typ.strip()], True))
    return StructType(fields)

SLOW_LOG = columns(
    "cluster string, instance string, time timestamp, collected_at timestamp, "
    "txn_start_ts bigint, user string, host string, db string, digest string, "
    "plan_digest string, query string, plan string, query_time double, parse_time double, "
    "succ boolean, is_internal boolean, plan_from_binding boolean, total_keys bigint, "
    "process_keys bigint, mem_max bigint, disk_max bigint, result_rows bigint, index_names string"
)

STMT_HISTORY = columns(
    "cluster string, summary_kind string, instance string, summary_begin_time timestamp, "
    "summary_end_time timestamp, digest string, plan_digest string, stmt_type string, "
    "schema_name string, table_names string, digest_text string, query_sample_text string, "
    "prev_sample_text string, plan string, exec_count bigint, sum_latency bigint, "
    "avg_latency bigint, max_latency bigint, avg_mem bigint, avg_disk bigint, "
    "avg_result_rows bigint, avg_processed_keys bigint, avg_total_keys bigint, "
    "avg_affected_rows double, first_seen timestamp, last_seen timestamp"
)

SESSION_SNAPS = columns(
    "cluster string, snapshot_ts timestamp, instance string, id bigint, user string, "
    "host string, db string, command string, time bigint, state string, info string, "
    "digest string, mem bigint, disk bigint"
)

TRX_SNAPS = columns(
    "cluster string, snapshot_ts timestamp, instance string, id bigint, session_id bigint, "
    "state string, waiting_start_time timestamp, current_sql_digest string, "
    "current_sql_digest_text string, all_sql_digests string"
)

LOCK_WAITS = columns(
    "cluster string, snapshot_ts timestamp, trx_id bigint, current_holding_trx_id bigint, key string"
)

METRIC_SAMPLES = columns(
    "metric string, time timestamp, collected_at timestamp, cluster string, instance string, "
    "value double, device string, mountpoint string, fstype string, mode string, type string, "
    "quantile double"
)

FLEET_NODES = columns(
    "cluster string, role string, instance string, status_address string, host_ip string, "
    "physical_host string, hostname string, labels map<string,string>, version string, "
    "git_hash string, start_time timestamp, server_id bigint, cpu_cores int, cpu_arch string, "
    "memory_bytes bigint, data_dir string"
)

CLUSTER_SETTINGS = columns(
    "cluster string, component string, instance string, name string, value string"
)

TABLE_CATALOG = columns(
    "cluster string, pair_id bigint, side string, table_schema string, table_name string, "
    "table_type string, pk_type string, table_rows bigint, avg_row_length bigint, "
    "data_length bigint, index_length bigint, create_time timestamp"
)

INDEX_CATALOG = columns(
    "cluster string, pair_id bigint, side string, table_schema string, table_name string, "
    "key_name string, seq_in_index int, column_name string, non_unique boolean, "
    "nullable boolean, index_type string"
)

OBJECT_DEFS = columns(
    "cluster string, pair_id bigint, side string, kind string, schema_name string, "
    "object_name string, attrs map<string,string>, captured_at timestamp"
)

ARCHIVE_FILES = columns(
    "cluster string, host string, mount string, path string, size bigint, mtime timestamp, "
    "file_kind string"
)

TABLES: dict[str, StructType] = {
    "slow_log": SLOW_LOG,
    "stmt_history": STMT_HISTORY,
    "session_snaps": SESSION_SNAPS,
    "trx_snaps": TRX_SNAPS,
    "lock_waits": LOCK_WAITS,
    "metric_samples": METRIC_SAMPLES,
    "fleet_nodes": FLEET_NODES,
    "cluster_settings": CLUSTER_SETTINGS,
    "table_catalog": TABLE_CATALOG,
    "index_catalog": INDEX_CATALOG,
    "object_defs": OBJECT_DEFS,
    "archive_files": ARCHIVE_FILES,
}
