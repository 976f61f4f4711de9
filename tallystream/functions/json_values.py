"""Column expressions for inspecting and extracting JSON values parsed as VARIANT."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_type(variant: str) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``.

    A missing value is reported as ``null``.
    """
    return F.expr(f"""
        IF({variant} IS NULL, 'null', try_element_at(
            map('VOI', 'null', 'STR', 'string', 'BOO', 'boolean', 'OBJ', 'object', 'ARR', 'array',
                'BIG', 'number', 'DEC', 'number', 'DOU', 'number'),
            left(schema_of_variant({variant}), 3)))
    """)


def json_text(variant: str) -> Column:
    """Extract the unescaped value of a JSON string."""
    return F.try_variant_get(variant, "$", "string")


def json_number(variant: str) -> Column:
    """Extract a finite number or unquoted NaN as DOUBLE. Quoted numbers return null.

    Once serialized to JSON, only finite numbers can be cast; this is cheaper than ``variant_get``.
    """
    is_nan_sql = (
        f"""schema_of_variant({variant}) = 'DOUBLE' AND to_json({variant}) = '"NaN"'"""
    )
    finite_sql = f"try_cast(to_json({variant}) AS DOUBLE)"
    return F.expr(f"coalesce({finite_sql}, IF({is_nan_sql}, double('NaN'), NULL))")
