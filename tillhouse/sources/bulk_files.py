"""Serialize rows to the text formats used by NoSQL bulk loaders.

Executors write these files in parallel, and each store ingests them independently. No connector
is needed, and task retries cannot cause duplicate writes to a live store.

Keys and values are given as SQL expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json

# Mappings from Spark SQL types to Cassandra (CQL) types and Neo4j import header types.
_CQL_TYPE_MAP = {"string": "text", "int": "int", "bigint": "bigint", "double": "double"}
_NEO4J_TYPE_MAP = {
    "string": "string",
    "int": "int",
    "bigint": "long",
    "double": "double",
}


def _is_decimal(dtype: str) -> bool:
    return dtype.startswith("decimal")


def to_mongo_json(df: DataFrame, key: str) -> Column:
    """Serialize each row as Extended JSON for ``mongoimport``, preserving decimal precision."""
    fields = (
        (
            f"if({name} IS NULL, NULL, named_struct('$numberDecimal', string({name}))) AS {name}"
            if _is_decimal(dtype)
            else name
        )
        for name, dtype in df.dtypes
    )
    return F.expr(f"to_json(struct({key} AS _id, {', '.join(fields)}))")


def to_cassandra_json(df: DataFrame) -> Column:
    """Serialize each row for ``dsbulk`` or ``INSERT JSON``, omitting nulls to avoid tombstones."""
    return to_json(struct(*df.columns))


def build_cassandra_ddl(
    df: DataFrame, table_name: str, primary_key: Sequence[str]
) -> str:
    """Build the CQL ``CREATE TABLE`` statement for the output of :func:`to_cassandra_json`."""
    column_defs = [
        f"{name} {'decimal' if _is_decimal(dtype) else _CQL_TYPE_MAP[dtype]}"
        for name, dtype in df.dtypes
    ]
    body = ",\n    ".join([*column_defs, f"PRIMARY KEY ({', '.join(primary_key)})"])
    return f"CREATE TABLE IF NOT EXISTS {table_name} (\n    {body}\n);\n"


def to_valkey_commands(df: DataFrame, key: Column) -> Column:
    """Build RESP commands that replace a hash with a row's non-null fields.

    The output is for ``valkey-cli --pipe`` and omits the final newline, which the text writer adds.
    """

    def to_bulk_string(expr: str) -> str:
        return rf"'$' || octet_length({expr}) || '\r\n' || {expr}"

    fields = (
        rf"'${len(name)}\r\n{name}\r\n' || {to_bulk_string(f'string({name})')}"
        for name in df.columns
    )
    arg_count = " + ".join(["2", *(f"nvl2({name}, 2, 0)" for name in df.columns)])
    del_command = [r"'*2\r\n$3\r\nDEL'", to_bulk_string(key)]
    hset_command = [
        rf"'*' || ({arg_count}) || '\r\n$4\r\nHSET'",
        to_bulk_string(key),
        *fields,
    ]
    return F.expr(
        rf"concat_ws('\r\n', {', '.join(del_command + hset_command)}) || '\r'"
    )


def to_neo4j_csv(*values: str) -> Column:
    """Build a CSV record for ``neo4j-admin database import``. Only nulls are unquoted and empty."""
    quoted_values = (
        f"""nvl('"' || replace(string({v}), '"', '""') || '"', '')""" for v in values
    )
    return F.expr(f"concat_ws(',', {', '.join(quoted_values)})")


def build_node_header(df: DataFrame, label: str) -> str:
    """Build the Neo4j node CSV header: an ID field followed by the DataFrame's columns.

    Neo4j has no decimal type, so decimal columns are imported as doubles.
    """
    column_defs = (
        f"{name}:{'double' if _is_decimal(dtype) else _NEO4J_TYPE_MAP[dtype]}"
        for name, dtype in df.dtypes
    )
    return ",".join([f":ID({label})", *column_defs]) + "\n"


def build_relationship_header(start_label: str, end_label: str) -> str:
    """Build the Neo4j CSV header for relationships between nodes with the given labels."""
    return f":START_ID({start_label}),:END_ID({end_label})\n"
