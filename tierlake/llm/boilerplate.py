"""Removing lines that are spread over many sites, with built-in functions only.

How often a line occurs says little: one site may repeat a heading a million times. What marks
boilerplate is the number of different sites that carry it. Each task folds the sites of a line
into a HyperLogLog sketch, so a line in a third of all documents costs one sketch per task. The
merged estimate settles most lines, and those near the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tierlake.operators.lookups import Lookup
from tierlake.sources.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12
# Lines within so many standard errors of the threshold are counted exactly.
MARGIN_STD_ERRORS = 8

_WHITESPACE = " \t\r\x0b\x0c"


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """The lines that at least ``min_sites`` different sites carry.

    Returns ``line_hash``, ``sites`` (exact near the threshold, else an estimate) and
    ``first_doc_id``, the least id that has the line. Lines end at line feeds and are compared
    without the blanks around them. Blank lines don't count, and a null site is no site.
    """
    lines = docs.select(
        "doc_id", col(site).cast("string").alias("site"), _explode_lines("text")
    ).filter(col("site").isNotNull())
    sightings = _hash_nonblank_lines(lines).select("doc_id", "site", "line_hash")
    doubt = math.ceil(min_sites * MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    # A sketch skips the empty string, so it is given a hash of the site.
    sketch = hll_sketch_agg(xxhash64("site"), sketch_bits)
    plausible = materialize(
        sightings.groupBy("line_hash")
        .agg(
            hll_sketch_estimate(sketch).alias("sites"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .filter(col("sites") >= min_sites - doubt)
    )
    is_certain = col("sites") > min_sites + doubt
    doubtful = plausible.filter(~is_certain).drop("sites")
    visits = sightings.drop("doc_id")
    if Lookup(doubtful, "line_hash").is_small:
        doubtful = broadcast(doubtful)
    else:
        visits = visits.distinct()
    counted = (
        visits.join(doubtful, "line_hash")
        .groupBy("line_hash", "first_doc_id")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return plausible.filter(is_certain).unionByName(counted)


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Cut the :func:`widespread_lines` out of every text.

    Returns one row per row of ``docs``, repeated rows and null ids included: the row itself as
    the struct ``document``, the remaining ``text``, ``n_lines`` and ``n_removed``. Other lines
    keep their order and spelling. A null text stays null and has no lines; a text that loses all
    its lines becomes empty. With ``keep_first`` the document with the least id keeps each line, so
    that a widely copied text doesn't vanish from the corpus.
    """
    spread = Lookup(
        materialize(find_boilerplate_lines(docs, min_sites, site, sketch_bits)),
        "line_hash",
    )
    # The text's hash tells apart rows that share an id, and a struct matches null ids.
    row_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    lines = _hash_nonblank_lines(
        docs.select(row_key.alias("row_key"), _explode_lines("text"))
    ).drop("line")
    removed = spread.attach(lines, col("line_hash"), "spread").filter(
        col("spread").isNotNull()
    )
    if keep_first:
        removed = removed.filter(
            ~col("row_key.doc_id").eqNullSafe(col("spread.first_doc_id"))
        )
    cuts = materialize(
        removed.groupBy("row_key").agg(collect_set("line_no").alias("line_nos"))
    )

    rows = docs.select(struct("*").alias("document"), row_key.alias("row_key"))
    if Lookup(cuts, "row_key").is_small:
        cuts = broadcast(cuts)
    split = rows.join(cuts, "row_key", "left").withColumn(
        "lines", F.split("document.text", "\n")
    )
    kept = array_except(sequence(lit(0), size("lines") - 1), "line_nos")
    remaining = array_join(transform(kept, lambda line_no: col("lines")[line_no]), "\n")
    return split.select(
        "document",
        when(isnull("line_nos"), col("document.text"))
        .otherwise(remaining)
        .alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size("line_nos"), lit(0)).cast("long").alias("n_removed"),
    )


def _explode_lines(text: str) -> Column:
    return posexplode(F.split(text, "\n")).alias("line_no", "line")


def _hash_nonblank_lines(lines: DataFrame) -> DataFrame:
    content = btrim("line", lit(_WHITESPACE))
    is_blank = ~col("line").rlike(f"[^{_WHITESPACE}]")
    return lines.filter(~is_blank).withColumn("line_hash", unhex(md5(content)))
