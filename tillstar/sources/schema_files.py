"""Sidecar schema files for CSV data: JSON lists of ``{"name", "type", "mode"}`` objects."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from tillstar.schema import DATE, BOOLEAN, TIMESTAMP, INTEGER, MONEY, TEXT
from tillstar.sources import files

# Maps schema file type names to Spark types.
TYPES = {
    "STRING": TEXT,
    "INTEGER": INTEGER,
    "NUMERIC": MONEY,
    "BOOLEAN": BOOLEAN,
    "DATE": DATE,
    "TIMESTAMP": TIMESTAMP,
}
# Type aliases accepted on read.
TYPE_SYNONYMS = {"INT64": INTEGER, "BOOL": BOOLEAN}
# Maps column modes to nullability.
MODES = {"NULLABLE": True, "REQUIRED": False}


def type_name(data_type: DataType) -> str:
    """Return the schema file type name for a Spark type."""
    for name, supported_type in TYPES.items():
        if isinstance(data_type, type(supported_type)):
            return name
    raise ValueError(f"A schema file cannot describe {data_type.simpleString()}")


def schema_to_json(schema: StructType) -> str:
    """Serialize ``schema`` to schema file JSON."""
    nullable_to_mode = {nullable: mode for mode, nullable in MODES.items()}
    columns = [
        {
            "name": field.name,
            "type": type_name(field.dataType),
            "mode": nullable_to_mode[field.nullable],
        }
        for field in schema
    ]
    return json.dumps(columns, indent=2) + "\n"


def schema_from_json(text: str) -> StructType:
    """Parse schema file JSON into a Spark schema. Columns without a mode are nullable."""
    types = TYPES | TYPE_SYNONYMS
    fields = []
    for column in json.loads(text):
        column_type = column["type"].upper()
        mode = column.get("mode", "NULLABLE").upper()
        if column_type not in types or mode not in MODES:
            raise ValueError(
                f"Column {column['name']} cannot be loaded as {mode} {column_type}"
            )
        fields.append(StructField(column["name"], types[column_type], MODES[mode]))
    return StructType(fields)


def write_schema(
    spark: SparkSession, directory: str, table_name: str, schema: StructType
) -> None:
    """Write a table's schema file to ``directory``."""
    files.write_text(spark, _schema_path(directory, table_name), schema_to_json(schema))


def read_schema(spark: SparkSession, directory: str, table_name: str) -> StructType:
    """Read a table's schema file from ``directory``."""
    return schema_from_json(files.read_text(spark, _schema_path(directory, table_name)))


def _schema_path(directory: str, table_name: str) -> str:
    return f"{directory}/{table_name}_schema.json"
