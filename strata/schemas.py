"""Fixed schemas shared by the scanning operators."""

from __future__ import annotations

from pyspark.sql import types as T

# One enclosing container: its offset in its own buffer, its class, and its MD5 or status.
LINEAGE_ENTRY = T.StructType(
    [
        T.StructField("byte_offset", T.LongType()),
        T.StructField("artifact_class", T.StringType()),
        T.StructField("md5", T.StringType()),
    ]
)
LINEAGE_TYPE = T.ArrayType(LINEAGE_ENTRY)

FINDING_FIELDS = ["recursion_prefix", "byte_offset", "artifact_class", "artifact", "depth"]
