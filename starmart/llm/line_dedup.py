"""Dropping lines that many documents share, such as licence and menu lines.

Only DataFrame functions are used. A line is known by a 128-bit hash of its
normalised text, so no line text is shuffled. The lines to drop are found per
hash and joined back as positions; whole texts move once, by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.star_store import checkpointed

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z lowered."""
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, LOWER)


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents, but for one copy.

    Lines are compared without white space at their ends and with A-Z lowered;
    shorter ones than ``min_chars`` stay. All its lines stay in the document
    with the largest id among those that hold it, repeats within it included.
    The result has the columns of ``docs`` with the text rewritten (the lines
    that stay, in order, joined by a line feed) and ``n_lines`` (before) and
    ``n_dropped``, which replace columns of those names.

    A NULL text counts as one empty line and becomes empty. Repeated rows of
    one id count as one document and are treated alike. Rows with a NULL id
    never count as a holder of a line; they lose a common line. An empty table
    gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own if c != text_col]).alias("row"),
                       F.col(id_col).alias("id"), text.alias("body"),
                       F.xxhash64(text).alias("body_hash"))
    lines = (rows.select("id", "body_hash", F.posexplode(F.split("body", "\n")).alias("at", "line"))
             .where(F.length("line") >= min_chars)
             .select("id", "body_hash", "at", line_key(F.col("line")).alias("key"))
             .where(F.length("key") >= min_chars)
             .select("id", "body_hash", "at", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit(1), "key").alias("h2")))
    common = checkpointed(lines.groupBy("h1", "h2")
                          .agg(F.count_distinct("id").alias("held_by"), F.max("id").alias("keeper"))
                          .where(F.col("held_by") >= min_docs).select("h1", "h2", "keeper"))
    dropped = (lines.join(common, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("id").alias("in_id"), F.col("body_hash").alias("in_body"))
               .agg(F.collect_set("at").alias("gone")))
    found = rows.join(dropped, F.col("id").eqNullSafe(F.col("in_id"))
                      & (F.col("body_hash") == F.col("in_body")), "left")
    n_lines = F.size(F.split("body", "\n"))
    staying = F.array_except(F.sequence(F.lit(0), n_lines - 1), "gone")
    # The one-element array binds the split lines once for all positions.
    kept = F.when(F.col("gone").isNull(), F.col("body")).otherwise(F.transform(
        F.array(F.split("body", "\n")),
        lambda all_lines: F.array_join(F.transform(staying, lambda i: all_lines[i]), "\n"))[0])
    return found.select(
        *[(kept if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in own],
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
