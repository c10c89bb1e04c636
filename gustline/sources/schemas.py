"""Declared schemas of the input tables and the intermediate tables between stages."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gustline.names import MEASURES, METERED_FARMS

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()
_MEASURE_TYPES = dict.fromkeys(MEASURES, _DOUBLE)
_FARM_COLUMN_TYPES = dict.fromkeys(METERED_FARMS, _DOUBLE)
_FARM_HOUR_TYPES = {"site_id": _BIGINT, "windfarm": _STRING, "valid_at": _TIMESTAMP}


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


FORECAST_LINES = _build_schema(
    line_id=_BIGINT,
    site_id=_BIGINT,
    windfarm=_STRING,
    issue_date=_BIGINT,
    hors=_INT,
    **_MEASURE_TYPES,
    received_at=_TIMESTAMP,
)
METER_LINES = _build_schema(
    line_id=_BIGINT,
    site_id=_BIGINT,
    valid_date=_BIGINT,
    **_FARM_COLUMN_TYPES,
    received_at=_TIMESTAMP,
)
TEST_HOURS = _build_schema(test_id=_BIGINT, site_id=_BIGINT, valid_date=_BIGINT)
WIDE_PREDICTIONS = _build_schema(
    site_id=_BIGINT, valid_at=_TIMESTAMP, **_FARM_COLUMN_TYPES
)
UPLOADS = _build_schema(
    upload_id=_BIGINT,
    site_id=_BIGINT,
    file_name=_STRING,
    received_at=_TIMESTAMP,
    body=_STRING,
)

# The merged table has one row per forecast; the reduced and clipped tables have one row per farm and hour.
MERGED = _build_schema(**_FARM_HOUR_TYPES, hors=_INT, **_MEASURE_TYPES, wp=_DOUBLE)
HOURS = MERGED

# Columns common to all feature tables, regardless of the configured features.
KEYED_HOURS = _build_schema(**_FARM_HOUR_TYPES)
LABELLED_HOURS = _build_schema(**_FARM_HOUR_TYPES, wp=_DOUBLE)
