"""Explicit schemas of the landed tables and of the datasets the jobs write.

Landed tables are always read with these schemas so a drifting file cannot
change a column's type under a running job.  Ids are strings throughout:
leading zeros are meaningful.
"""

from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS, BIN = T.TimestampType(), T.BinaryType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATALOG_ENTRIES = _struct(
    ("id", S), ("anions", T.ArrayType(S)), ("num_elements", I), ("content_type", S),
    ("CollectionCode", L), ("StructuredFormula", S), ("added_at", TS))

SEARCH_RESPONSES = _struct(
    ("response_id", L), ("run_id", S), ("anion", S), ("num_elements", I), ("page", I),
    ("status", I), ("content_type", S), ("body", S), ("received_at", TS))

PROPERTY_RESPONSES = _struct(
    ("chunk_id", L), ("run_id", S), ("ids", T.ArrayType(S)), ("status", I), ("body", S),
    ("received_at", TS))

PAYLOAD_RESPONSES = _struct(
    ("response_id", L), ("run_id", S), ("id", S), ("kind", S), ("status", I),
    ("content_type", S), ("content", BIN), ("received_at", TS))

LEDGER_LINES = _struct(("line", S), ("run_id", S), ("logged_at", TS))

HARVEST_RUNS = _struct(
    ("run_id", S), ("mode", S), ("started_at", TS), ("anions", T.ArrayType(S)),
    ("num_elements", T.ArrayType(I)), ("property_list", T.ArrayType(S)),
    ("test_ids", T.ArrayType(S)), ("download_ppimg", B), ("pp_params", S),
    ("get_xy_export", B), ("xy_export_params", S))

CHEM_ELEMENTS = _struct(("symbol", S), ("atomic_number", I),
                        ("electronegativity", T.DecimalType(3, 2)))

CUSTOM_PROPERTY_RESPONSES = _struct(
    ("chunk_id", L), ("run_id", S), ("property_list", T.ArrayType(S)), ("ids", T.ArrayType(S)),
    ("status", I), ("body", S), ("received_at", TS))

LANDED_SCHEMAS = {
    "rerun_payload_responses": PAYLOAD_RESPONSES,
    "custom_property_responses": CUSTOM_PROPERTY_RESPONSES,
    "catalog_entries": CATALOG_ENTRIES,
    "search_responses": SEARCH_RESPONSES,
    "property_responses": PROPERTY_RESPONSES,
    "payload_responses": PAYLOAD_RESPONSES,
    "ledger_lines": LEDGER_LINES,
    "harvest_runs": HARVEST_RUNS,
    "chem_elements": CHEM_ELEMENTS,
}

# The dataset a run writes, in column order (the run id is the partition).
DATASET = _struct(("id", S), ("CollectionCode", L), ("StructuredFormula", S),
                  ("reduced_formula", S))

# The typed ledger: one row per finished (id, kind).
TYPED_LEDGER = _struct(("id", S), ("kind", S), ("run_id", S), ("received_at", TS))

AMOUNT = T.DecimalType(18, 8)
