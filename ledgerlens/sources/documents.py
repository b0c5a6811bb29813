"""Parsing of landed submissions and company-facts JSON, one row per company.

Each company's document is parsed in the task that reads it; everything that
can be decided per company (validity, failures, counts) is computed with
higher-order array functions on that one row, so no per-company shuffle is
needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import config, schemas
from ledgerlens.functions import parse_iso_date
from ledgerlens.sources.landed import current_company_files

STRICT_JSON = {"allowSingleQuotes": "false"}


def read_object(body: Column, schema: T.StructType) -> Column:
    """The JSON object that ``body`` consists of; null if it is anything else.

    Read as the only element of a list: blank text gives an empty list, and text
    behind the object breaks it. Fields of an unexpected type are null.
    """
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("\n]")), T.ArrayType(schema), STRICT_JSON)
    return F.get(F.filter(F.array(parsed), lambda p: F.size(p) == 1), F.lit(0))[0]


def typed_record(record: Column) -> Column:
    """A fact record with its value as a number and its fiscal year as a whole one, or null where they are not."""
    cast = {"val": "decimal(28,6)", "fy": "decimal(12,2)"}
    fields = [record[f].try_cast(cast[f]) if f in cast else record[f] for f in schemas.FACT_RECORD.names]
    year = schemas.FACT_RECORD.names.index("fy")
    fields[year] = fields[year].try_cast("int")
    return F.struct(*[value.alias(name) for name, value in zip(schemas.FACT_RECORD.names, fields)])


def parse_submissions(submission_docs: DataFrame) -> DataFrame:
    """Current submissions landing per company, parsed.

    Columns: cik, file_name, landed_at, valid, recent (struct of the parallel
    arrays), error (null when the body is a readable JSON object).
    """
    cur = current_company_files(submission_docs)
    parsed = read_object(F.col("body"), schemas.SUBMISSIONS)
    return (
        cur.select("cik", "file_name", "landed_at", parsed.alias("doc"))
        .select(
            "cik",
            "file_name",
            "landed_at",
            F.col("doc").isNotNull().alias("valid"),
            F.col("doc.filings.recent").alias("recent"),
        )
        .withColumn(
            "error",
            F.when(~F.col("valid"), F.lit("invalid_json: body is not a readable JSON object")),
        )
    )


def _arr(name: str) -> Column:
    return F.col(f"recent.{name}")


def _n(name: str) -> Column:
    return F.coalesce(F.size(_arr(name)), F.lit(0))


def scan_submissions(submission_docs: DataFrame) -> DataFrame:
    """Array lengths of each current submissions file, or an error row."""
    p = parse_submissions(submission_docs)

    def count(name: str) -> Column:
        return F.when(F.col("valid"), _n(name)).cast("int")

    return p.select(
        "cik",
        "file_name",
        "landed_at",
        count("form").alias("n_forms"),
        count("filingDate").alias("n_dates"),
        count("accessionNumber").alias("n_accessions"),
        count("primaryDocument").alias("n_documents"),
        "error",
    )


def submissions_status(parsed: DataFrame, as_of: Column, years_back: int) -> DataFrame:
    """Per company: whether the filing index can be built, why not, and its size.

    A company fails if its body is unreadable, a kept-form ``filingDate`` is
    missing or invalid, or an in-window kept filing lacks its accession number
    or primary document. ``reason`` classifies the first failure that applies.
    """
    cutoff = F.date_sub(as_of, 365 * years_back)
    idx = F.sequence(F.lit(0), F.size(_arr("form")) - 1)
    forms = F.array(*[F.lit(f) for f in config.INDEX_FORMS])

    def kept(i: Column) -> Column:
        return F.array_contains(forms, F.get(_arr("form"), i))

    def date_at(i: Column) -> Column:
        return parse_iso_date(F.get(_arr("filingDate"), i))

    def in_window(i: Column) -> Column:
        return kept(i) & (date_at(i) > cutoff)

    has_forms = F.coalesce(F.size(_arr("form")), F.lit(0)) > 0
    bad_date = has_forms & F.exists(idx, lambda i: kept(i) & date_at(i).isNull())
    short = has_forms & F.exists(
        idx,
        lambda i: in_window(i)
        & (F.get(_arr("accessionNumber"), i).isNull() | F.get(_arr("primaryDocument"), i).isNull()),
    )
    n_rows = F.when(has_forms, F.size(F.filter(idx, in_window))).otherwise(0)
    reason = (
        F.when(~F.col("valid"), F.lit("invalid_json"))
        .when(bad_date, F.lit("invalid_date"))
        .when(short, F.lit("short_array"))
    )
    error = (
        F.when(~F.col("valid"), F.col("error"))
        .when(bad_date, F.lit("invalid_date: a 10-K or 10-Q filingDate is missing or not a valid date"))
        .when(short, F.lit("short_array: an in-window filing lacks its accessionNumber or primaryDocument"))
    )
    return parsed.select(
        "cik",
        "file_name",
        "landed_at",
        "recent",
        reason.alias("reason"),
        error.alias("error"),
        F.when(reason.isNull(), n_rows).cast("bigint").alias("n_filings"),
    )


def parse_facts(fact_docs: DataFrame) -> DataFrame:
    """Current company-facts landing per company, parsed.

    Columns: cik, file_name, landed_at, valid, usgaap (map of tag to its JSON
    text), error.
    """
    cur = current_company_files(fact_docs)
    parsed = read_object(F.col("body"), schemas.COMPANY_FACTS)
    return (
        cur.select("cik", "file_name", "landed_at", parsed.alias("doc"))
        .select(
            "cik",
            "file_name",
            "landed_at",
            F.col("doc").isNotNull().alias("valid"),
            F.col("doc.facts").getField("us-gaap").alias("usgaap"),
        )
        .withColumn(
            "error",
            F.when(~F.col("valid"), F.lit("invalid_json: body is not a readable JSON object")),
        )
    )


def scan_company_facts(fact_docs: DataFrame) -> DataFrame:
    """Summary of each current company-facts file's us-gaap content."""
    p = parse_facts(fact_docs)
    tracked = F.array(*[F.lit(t) for _, t in config.FINANCIAL_METRICS])
    usgaap = F.col("usgaap")
    records = F.transform(
        F.map_values(usgaap),
        lambda tag: F.aggregate(
            F.coalesce(F.map_values(units_of(tag)), F.array().cast("array<string>")),
            F.lit(0).cast("bigint"),
            lambda n, unit: n + F.coalesce(F.json_array_length(unit), F.lit(0)),
        ),
    )
    n_records = F.aggregate(records, F.lit(0).cast("bigint"), lambda n, tag: n + tag)
    valid = F.col("valid")
    return p.select(
        "cik",
        "file_name",
        "landed_at",
        F.when(valid, usgaap.isNotNull()).alias("has_us_gaap"),
        F.when(valid, F.coalesce(F.size(F.map_keys(usgaap)), F.lit(0))).cast("int").alias("n_tags"),
        F.when(
            valid,
            F.coalesce(F.size(F.array_intersect(F.map_keys(usgaap), tracked)), F.lit(0)),
        ).cast("int").alias("n_tracked"),
        F.when(valid, F.coalesce(n_records, F.lit(0))).cast("bigint").alias("n_records"),
        "error",
    )


def units_of(tag: Column) -> Column:
    """The units of a tag's JSON text, in document order: a map of unit to the JSON text of its records."""
    return F.from_json(tag, schemas.FACT_TAG, STRICT_JSON)["units"]


def tracked_units(usgaap: Column, fallback: bool = False) -> Column:
    """Array of the tracked tags a company reports, each with its chosen unit.

    Per present tag the unit is ``USD`` if that key exists (even with an empty
    list), else the first unit key in document order; a tag without units
    gives nothing. Elements: metric, metric_name, metric_pos, priority, unit,
    records.
    """
    spec = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.lit(t).alias("metric_name"),
                F.lit(pos).alias("metric_pos"),
                F.lit(prio).alias("priority"),
            )
            for m, t, pos, prio in config.metric_tags(fallback)
        ]
    )

    def with_units(s: Column) -> Column:
        return F.struct(s.alias("tag"), units_of(F.try_element_at(usgaap, s["metric_name"])).alias("units"))

    def with_unit(s: Column) -> Column:
        usd = F.map_contains_key(s["units"], F.lit("USD"))
        unit = F.when(usd, F.lit("USD")).otherwise(F.get(F.map_keys(s["units"]), 0))
        return F.struct(s["tag"].alias("tag"), unit.alias("unit"), F.try_element_at(s["units"], unit).alias("records"))

    def parsed(s: Column) -> Column:
        listed = F.when(F.startswith(s["records"], F.lit("[")), s["records"])  # a lone object is no list
        records = F.from_json(listed, schemas.FACT_RECORDS, STRICT_JSON)
        fields = [s["tag"][f].alias(f) for f in ("metric", "metric_name", "metric_pos", "priority")]
        return F.struct(*fields, s["unit"].alias("unit"), F.transform(records, typed_record).alias("records"))

    # Step by step, so that no step's JSON is read again for each of its fields.
    reported = F.filter(F.transform(F.transform(spec, with_units), with_unit), lambda s: s["unit"].isNotNull())
    return F.transform(reported, parsed)


def facts_status(parsed: DataFrame, as_of: Column, years_back: int, fallback: bool = False) -> DataFrame:
    """Per company: whether its financial table can be built, and its size.

    A company fails if its body is unreadable, a record of a chosen unit lacks
    ``end`` or ``filed`` or has an invalid one, or an in-window record lacks
    ``val``. ``fallback`` adds the alternate tags, whose records are judged in
    the same way. Also derives ``annual_metrics``: the metrics having an
    in-window record with fiscal period ``FY`` (null fiscal years included),
    which gate the cash-flow checks.
    """
    cutoff = F.date_sub(as_of, 365 * years_back)
    # Build the tag arrays once as columns; the checks below reference them.
    parsed = parsed.select(
        "cik",
        "file_name",
        "landed_at",
        "valid",
        "error",
        tracked_units(F.col("usgaap"), fallback).alias("_tags"),
    )
    tags = F.col("_tags")

    def recs(t: Column) -> Column:
        return F.coalesce(t["records"], F.filter(t["records"], lambda _: F.lit(False)))

    def filed_in(r: Column) -> Column:
        return parse_iso_date(r["filed"]) > cutoff

    bad_date = F.exists(
        tags,
        lambda t: F.exists(
            recs(t),
            lambda r: parse_iso_date(r["end"]).isNull() | parse_iso_date(r["filed"]).isNull(),
        ),
    )
    no_val = F.exists(
        tags, lambda t: F.exists(recs(t), lambda r: filed_in(r) & r["val"].isNull())
    )
    n_rows = F.aggregate(
        tags,
        F.lit(0).cast("bigint"),
        lambda acc, t: acc + F.size(F.filter(recs(t), filed_in)),
    )
    annual = F.array_distinct(
        F.transform(
            F.filter(
                tags,
                lambda t: F.exists(recs(t), lambda r: filed_in(r) & (r["fp"] == F.lit("FY"))),
            ),
            lambda t: t["metric"],
        )
    )
    reason = (
        F.when(~F.col("valid"), F.lit("invalid_json"))
        .when(bad_date, F.lit("invalid_date"))
        .when(no_val, F.lit("missing_value"))
    )
    error = (
        F.when(~F.col("valid"), F.col("error"))
        .when(bad_date, F.lit("invalid_date: a fact record lacks end or filed, or has an invalid one"))
        .when(no_val, F.lit("missing_value: an in-window fact record lacks val"))
    )
    return parsed.select(
        "cik",
        "file_name",
        "landed_at",
        F.when(F.col("valid"), tags).alias("tags"),
        reason.alias("reason"),
        error.alias("error"),
        F.when(reason.isNull(), F.coalesce(n_rows, F.lit(0))).cast("bigint").alias("n_facts"),
        F.when(reason.isNull(), F.coalesce(annual, F.array().cast("array<string>"))).alias(
            "annual_metrics"
        ),
    )
