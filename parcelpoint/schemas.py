"""Declared schemas of the input tables and of the tables the geocoder writes.

Every read goes through these declarations; nothing is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PERMITS = _struct(
    ("base_id", _L),
    ("addr_number", _S),
    ("pre_dir", _S),
    ("street", _S),
    ("post_dir", _S),
    ("city", _S),
    ("zip", _S),
    ("parcel_no", _S),
    ("x", _I),
    ("y", _I),
    ("address_x", _D),
    ("address_y", _D),
    ("parcel_x", _D),
    ("parcel_y", _D),
    ("geocoded_at", _TS),
    ("geocoded_parcel", _S),
    ("geocoded_address", _S),
)

MASTER_PERMITS = _struct(
    ("base_id", _L),
    ("issue_date", _TS),
    ("co_date", _TS),
    ("void_date", _TS),
)

ASSOC_PERMITS = _struct(
    ("base_id", _L),
    ("permit_no", _S),
    ("issue_date", _TS),
    ("void_date", _TS),
)

INSPECTIONS = _struct(
    ("insp_req_id", _L),
    ("permit_no", _S),
    ("inspection_code", _S),
    ("result", _S),
    ("requested_at", _TS),
)

INSPECTION_CODES = _struct(
    ("inspection_code", _S),
    ("is_final", _I),
    ("code_type", _I),
    ("description", _S),
)

ADDRESS_SITES = _struct(
    ("object_id", _L),
    ("house", _L),
    ("unit", _S),
    ("pre_dir", _S),
    ("street", _S),
    ("suffix_dir", _S),
    ("community", _S),
    ("zip", _S),
    ("x", _D),
    ("y", _D),
)

VERTEX = _struct(("x", _D), ("y", _D))

PARCEL_SHAPES = _struct(
    ("pin", _S),
    ("shape_id", _L),
    ("rings", T.ArrayType(T.ArrayType(VERTEX))),
)

# Staging table consumed by the write-back: one row per resolved permit.
UPDATES = _struct(
    ("base_id", _L),
    ("parcel_no", _S),
    ("lookup_key", _S),
    ("x", _D),
    ("y", _D),
    ("address_x", _D),
    ("address_y", _D),
    ("parcel_x", _D),
    ("parcel_y", _D),
)

# Past geocoding passes, what each found, and the permits table as each began.
PASS_RUNS = _struct(("run_ts", T.TimestampNTZType()), ("finished_at", T.TimestampNTZType()))
PASS_RESULTS = _struct(
    ("result_id", _L),
    ("run_ts", T.TimestampNTZType()),
    ("base_id", _L),
    ("parcel_no", _S),
    ("lookup_key", _S),
    ("x", T.IntegerType()),
    ("y", T.IntegerType()),
)
# Results with both lookups, as the write-back needs them.
PLACED_RESULTS = T.StructType(PASS_RESULTS.fields + UPDATES.fields[5:])
PERMIT_SNAPSHOTS = _struct(
    ("base_id", _L),
    ("run_ts", T.TimestampNTZType()),
    ("x", T.IntegerType()),
    ("y", T.IntegerType()),
    ("geocoded_at", T.TimestampNTZType()),
    ("geocoded_parcel", _S),
    ("geocoded_address", _S),
)

# Whole permits rows as each pass found them.
PERMIT_HISTORY = T.StructType([PERMITS["base_id"], *_struct(("run_ts", _TS)), *PERMITS.fields[1:]])

# One row per scheduled run.
RUNS = _struct(
    ("run_ts", _TS),
    ("candidates", _L),
    ("resolved", _L),
    ("rejected", _L),
    ("remaining", _L),
    ("alerted", T.BooleanType()),
)

# Append-only log of records that could not be stored.
REJECTS = _struct(
    ("application", _S),
    ("error_text", _S),
    ("error_message", _S),
    ("error_source", _S),
    ("base_id", _L),
)

# Append-only queue of notifications; delivery happens elsewhere.
OUTBOX = _struct(
    ("recipient", _S),
    ("subject", _S),
    ("body", _S),
)

TABLES: dict[str, T.StructType] = {
    "permits": PERMITS,
    "master_permits": MASTER_PERMITS,
    "assoc_permits": ASSOC_PERMITS,
    "inspections": INSPECTIONS,
    "inspection_codes": INSPECTION_CODES,
    "address_sites": ADDRESS_SITES,
    "parcel_shapes": PARCEL_SHAPES,
}

PERMIT_COLUMNS = PERMITS.fieldNames()
