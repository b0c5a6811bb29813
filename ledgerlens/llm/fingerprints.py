"""Document fingerprints as invertible Bloom lookup sketches.

A text's paragraphs are hashed, and each digest is added to three of the cells
of a small table: a cell counts its digests and keeps their XOR and that of a
checksum. Subtracting two tables cancels what the texts share. Cells that are
left with one digest give it away; taken out of its other cells, it uncovers
more. If that stalls, the table was too small: it is tried again with the
digests dealt out over more and more tables.

Everything here is made of Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged

PIECE = 200  # characters; longer paragraphs are hashed in pieces of this length
PARTS = 3  # of a table; each digest has one cell in each part
PART_BITS = 3  # 2 ** PART_BITS cells in a part
ROUNDS = 8  # of taking out digests; a table that needs more counts as failed
LOAD = 6  # digests in each table at the second try
CELL = "struct<n:int,digests:bigint,checks:bigint>"


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs; none for a null or empty text."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^\\n]{{1,{PIECE}}}"), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(piece)))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _in_cell(digest: Column, cell: Column) -> Column:
    """Does the digest belong to the cell? Cells count through the parts one after another."""
    part = F.shiftright(cell, PART_BITS)
    bits = F.when(part == 0, digest).when(part == 1, F.shiftrightunsigned(digest, PART_BITS)).otherwise(F.shiftrightunsigned(digest, 2 * PART_BITS))
    mask = F.lit((1 << PART_BITS) - 1)
    return bits.bitwiseAND(mask.cast("long")) == cell.bitwiseAND(mask)


def sketch(digests: Column) -> Column:
    """The table of an array of distinct digests, as an array of cells."""
    zero = F.lit(0).cast("long")

    def cell(number: Column) -> Column:
        def summed(own: Column) -> Column:
            return F.struct(
                F.size(own).alias("n"),
                F.aggregate(own, zero, lambda x, d: x.bitwiseXOR(d)).alias("digests"),
                F.aggregate(own, zero, lambda x, d: x.bitwiseXOR(F.xxhash64(d))).alias("checks"),
            )

        return _let(F.filter(digests, lambda d: _in_cell(d, number)), summed)

    return F.transform(F.sequence(F.lit(0), F.lit((PARTS << PART_BITS) - 1)), cell)


def written_out(table: Column) -> Column:
    """A sketch as text: for each cell its count (capped by no limit), digests and checksum in hexadecimal."""
    wide = lambda value: F.lpad(F.hex(value), 16, "0")
    return F.lower(F.array_join(F.transform(table, lambda c: F.concat(F.hex(c["n"].cast("long")), F.lit("."), wide(c["digests"]), wide(c["checks"]))), "-"))


def subtracted(a: Column, b: Column) -> Column:
    return F.zip_with(
        a, b,
        lambda x, y: F.struct(
            (x["n"] - y["n"]).alias("n"), x["digests"].bitwiseXOR(y["digests"]).alias("digests"), x["checks"].bitwiseXOR(y["checks"]).alias("checks")
        ),
    )


def peeled(table: Column) -> Column:
    """The digests in a subtracted table, each with the side that it is on; null if some can't be told."""

    def lone(cells: Column) -> Column:
        found = F.filter(cells, lambda c: (F.abs(c["n"]) == 1) & (c["checks"] == F.xxhash64(c["digests"])))
        return F.array_distinct(F.transform(found, lambda c: F.struct(c["n"].alias("side"), c["digests"].alias("digest"))))

    def without(cells: Column, gone: Column) -> Column:
        def less(cell: Column, number: Column) -> Column:
            return F.aggregate(
                F.filter(gone, lambda g: _in_cell(g["digest"], number)),
                cell,
                lambda c, g: F.struct(
                    (c["n"] - g["side"]).alias("n"),
                    c["digests"].bitwiseXOR(g["digest"]).alias("digests"),
                    c["checks"].bitwiseXOR(F.xxhash64(g["digest"])).alias("checks"),
                ),
            )

        return F.transform(cells, less)

    def step(state: Column, _: Column) -> Column:
        return _let(
            lone(state["cells"]),
            lambda gone: F.struct(without(state["cells"], gone).alias("cells"), F.concat(state["found"], gone).alias("found")),
        )

    start = F.struct(table.cast(f"array<{CELL}>").alias("cells"), F.array().cast("array<struct<side:int,digest:bigint>>").alias("found"))
    done = lambda end: F.when(~F.exists(end["cells"], lambda c: (c["n"] != 0) | (c["digests"] != 0)), end["found"])
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, done)


def likeness(pairs: DataFrame) -> DataFrame:
    """``(key, likeness)`` for each row of ``pairs(key, a, b)``, whose keys are distinct.

    ``a`` and ``b`` are arrays of paragraph digests. Their likeness is the share of
    digests in both among those in either, from 0 to 1; 1 if both are empty. The
    differing digests come from the subtracted sketches alone.
    """
    counted = pairs.select("key", "a", "b", (F.size("a") + F.size("b")).alias("total"))
    tried = staged(counted.withColumn("differ", F.size(peeled(subtracted(sketch(F.col("a")), sketch(F.col("b")))))), "sketches")
    done = [tried.where("differ >= 0").select("key", "total", "differ")]
    failed, load = tried.where("differ < 0 or differ is null").drop("differ"), LOAD
    while not failed.isEmpty():
        tables = F.greatest(F.lit(2), F.ceil(F.col("total") * (1 / load)))
        sides = [
            failed.select("key", "total", tables.alias("tables"), F.lit(side).alias("side"), F.explode(side).alias("digest")) for side in ("a", "b")
        ]
        dealt = sides[0].union(sides[1]).withColumn("table", F.pmod(F.xxhash64("digest", F.lit(load)), F.col("tables")))
        own = lambda side: F.collect_list(F.when(F.col("side") == side, F.col("digest"))).alias(side)
        parts = dealt.groupBy("key", "total", "table").agg(own("a"), own("b"))
        parts = parts.select("key", "total", F.size(peeled(subtracted(sketch(F.col("a")), sketch(F.col("b"))))).alias("differ"))
        bad = F.max((F.coalesce("differ", F.lit(-1)) < 0).cast("int")).alias("bad")
        sums = staged(parts.groupBy("key", "total").agg(F.sum("differ").alias("differ"), bad), "sketches")
        done.append(sums.where("bad = 0").select("key", "total", "differ"))
        failed, load = staged(failed.join(sums.where("bad = 1").select("key"), "key", "left_semi"), "sketches"), load / 2
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    same = F.when(F.col("total") == 0, 1.0).otherwise((F.col("total") - F.col("differ")) / (F.col("total") + F.col("differ")))
    return found.select("key", same.alias("likeness"))
