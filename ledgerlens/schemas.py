"""Declared schemas of the landed JSON documents.

Bodies are parsed with ``from_json`` against these schemas: only the fields the
jobs read are materialized. Values whose type varies between files are read as
text and cast where they are used.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

RECENT_FIELDS = ["accessionNumber", "filingDate", "reportDate", "form", "primaryDocument"]

SUBMISSIONS = T.StructType(
    [
        T.StructField(
            "filings",
            T.StructType(
                [
                    T.StructField(
                        "recent",
                        T.StructType([T.StructField(f, T.ArrayType(_S)) for f in RECENT_FIELDS]),
                    )
                ]
            ),
        ),
    ]
)

FACT_RECORD = T.StructType(
    [
        T.StructField("end", _S),
        T.StructField("filed", _S),
        T.StructField("val", _S),
        T.StructField("fy", _S),
        T.StructField("fp", _S),
        T.StructField("form", _S),
        T.StructField("frame", _S),
        T.StructField("accn", _S),
    ]
)

# Tags, units and their lists of records stay JSON text until they are known to be
# wanted, so what other tags look like does not matter.
COMPANY_FACTS = T.StructType(
    [
        T.StructField(
            "facts",
            T.StructType([T.StructField("us-gaap", T.MapType(_S, _S))]),
        ),
    ]
)
FACT_TAG = T.StructType([T.StructField("units", T.MapType(_S, _S))])
FACT_RECORDS = T.ArrayType(FACT_RECORD)
