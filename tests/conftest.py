import json
import os
import sys
import uuid

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)

from ledgerlens.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    out = tmp_path_factory.mktemp("ledgerlens-out")
    s = build_session(
        "local[2]",
        "ledgerlens-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ledgerlens.outputDir": str(out),
            "spark.checkpoint.dir": str(out / "checkpoints"),
        },
    )
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def landed_tables(spark, base, **tables):
    """Write small landed tables (lists of dicts) as Parquet under ``base``."""
    from pyspark.sql import types as T

    schemas = {
        "ticker_directory": "entry_no bigint, cik_str bigint, ticker string, title string",
        "ticker_requests": "request_id bigint, ticker string, requested_at timestamp",
        "submission_docs": "file_name string, landed_at timestamp, body string",
        "fact_docs": "file_name string, landed_at timestamp, body string",
        "filing_docs": "doc_path string, landed_at timestamp, content_type string, html string",
    }
    os.makedirs(base, exist_ok=True)
    for name, schema in schemas.items():
        rows = tables.get(name, [])
        df = spark.createDataFrame([tuple(r.get(c.split()[0]) for c in schema.split(", ")) for r in rows], schema)
        df.write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    return base


def ts(s):
    import datetime as dt

    return dt.datetime.fromisoformat(s)


def facts_body(cik, tags):
    """Company-facts JSON: ``tags`` maps tag -> {unit: [records]}."""
    return json.dumps(
        {"cik": cik, "facts": {"us-gaap": {t: {"label": t, "units": u} for t, u in tags.items()}}}
    )


def fy_record(year, val, filed=None, end=None, fp="FY", form="10-K", accn=None):
    return {
        "end": end or f"{year}-12-31",
        "val": val,
        "accn": accn or f"0000001001-{str(year + 1)[2:]}-000001",
        "fy": year,
        "fp": fp,
        "form": form,
        "filed": filed or f"{year + 1}-02-01",
    }


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)
