"""Schemas for inventories, access logs and their supporting tables."""

from __future__ import annotations

# The fields of an inventory row, in file order. All are strings.
INVENTORY_COLUMNS = (
    "bucket",
    "key",
    "versionid",
    "islatest",
    "isdeletemarker",
    "size",
    "lastmodifieddate",
    "storageclass",
)

# The fields of a log record, in file order. The six connection fields are absent from old records.
REQUEST_COLUMNS = (
    "bucketowner",
    "bucket_name",
    "requestdatetime",
    "remoteip",
    "requester",
    "requestid",
    "operation",
    "key",
    "request_uri",
    "httpstatus",
    "errorcode",
    "bytessent",
    "objectsize",
    "totaltime",
    "turnaroundtime",
    "referrer",
    "useragent",
    "versionid",
)
CONNECTION_COLUMNS = (
    "hostid",
    "sigv",
    "ciphersuite",
    "authtype",
    "endpoint",
    "tlsversion",
)
LOG_COLUMNS = REQUEST_COLUMNS + CONNECTION_COLUMNS
LOG_NUMBER_COLUMNS = ("bytessent", "objectsize")

INVENTORY_SCHEMA = ", ".join(f"{name} string" for name in INVENTORY_COLUMNS)
LOG_SCHEMA = ", ".join(
    f"{name} {'bigint' if name in LOG_NUMBER_COLUMNS else 'string'}"
    for name in LOG_COLUMNS
)
LINES_SCHEMA = "file_name string, line_no bigint, line string"

TABLE_SCHEMAS = {
    "object_inventory": f"{INVENTORY_SCHEMA}, delivery_date date",
    "access_log": f"{LOG_SCHEMA}, log_file string",
    "inventory_lines": LINES_SCHEMA,
    "access_log_lines": LINES_SCHEMA,
    "prefix_owners": "entry_id bigint, prefix string, team string, assigned_on date",
    "lifecycle_rules": (
        "rule_id bigint, key_prefix string, status string, min_age_days int, min_size bigint, target_class string"
    ),
    "rate_cards": (
        "card string, storage_class string, storage_per_gib double, retrieval_per_gib double, per_10k_reads double"
    ),
    "class_terms": (
        "storageclass string, per_10k_transitions double, min_billed_bytes bigint, min_stay_days int, "
        "per_10k_writes double, transfer_per_gib double, storage_per_gib double, retrieval_per_gib double, "
        "per_10k_reads double"
    ),
}
