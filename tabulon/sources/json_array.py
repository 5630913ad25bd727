"""One JSON array of any size in one file, read by many tasks.

The file is split at every ``}``, which needs no knowledge of what came before. Whether such a brace ends
an element depends on two things that add up over pieces: the number of quotes before it, odd within a string, and the
depth of brackets outside strings. Both are summed within each part of the file, without the text, and then over the parts,
of which there are few. That tells where elements begin, so the file is cut there into stretches that are read on their own:
the text is moved once. Pieces up to an element's end form a chunk of text that is parsed on its own.
A task sorts a few small stretches, about as much text whatever the size of the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.session import materialize, prepare_session

BLANK = r"[ \t\n\r]*+"

# A part of the file has at most so many pieces, two to this power.
PART_BITS = 14

# Bytes of text that one task sorts and parses, and that one stretch holds unless a part is larger, about.
TASK_BYTES = 1 << 23
STRETCH_BYTES = 1 << 21


def _depth(text: Column) -> Column:
    """Brackets opened less brackets closed in ``text``, where it begins outside a string."""
    outside = F.regexp_replace(text, r'"[^"]*+(?:"|\z)', "")
    return F.regexp_count(outside, F.lit(r"[\[{]")) - F.regexp_count(outside, F.lit(r"\]"))


def _change(own: Column, inside: int) -> Column:
    """What a piece and its brace add to the depth, if ``own`` quotes stand up to its end in rows that begin
    outside (0) or inside (1) a string."""
    before, after = (own - F.col("quotes") + inside) % 2, (own + inside) % 2
    return F.when(before == 0, F.col("depth_0")).otherwise(F.col("depth_1")) - F.when(after == 0, 1).otherwise(0)


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """``(pos, el)``: every element of the array in the file ``path`` with its 0-based place, as VARIANT.

    An element must fit a task's memory, the file need not. If the file is not one JSON array, the result is
    a single row of nulls; an empty array gives no rows. A missing file raises an error at once.
    """
    prepare_session(spark)
    no_array = spark.range(1).select(F.lit(None).cast("bigint").alias("pos"), F.lit(None).cast("variant").alias("el"))
    row = F.monotonically_increasing_id()
    part = F.struct(F.col("_metadata.file_block_start").alias("block"), F.shiftright(row, PART_BITS).alias("rows"))
    bare = F.regexp_replace("value", r"\\.", "")
    quotes = F.regexp_count(bare, F.lit('"'))
    size = Observation()
    pieces = materialize(
        spark.read.option("lineSep", "}").text(path)
        .select(part.alias("part"), row.alias("row"), F.col("value").alias("text"), F.octet_length("value").alias("bytes"), (quotes % 2).alias("quotes"),
                _depth(bare).alias("depth_0"), _depth(F.regexp_replace(bare, r'^[^"]*+(?:"|\z)', "")).alias("depth_1"))
        .observe(size, F.sum("bytes").alias("bytes")), "json-pieces")
    tasks = 1 + (size.get["bytes"] or 0) // TASK_BYTES

    # What each part adds up to, and its first piece of the lowest depth outside strings, both for parts that begin
    # outside (0) and inside (1) a string. Within the array no piece begins lower than an element does.
    so_far = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    own = F.sum("quotes").over(so_far)
    stepped = (pieces.select("part", "row", "bytes", "quotes", "depth_0", "depth_1").repartition(tasks, "part")
               .select("*", ((own - F.col("quotes")) % 2).alias("odd"), _change(own, 0).alias("c0"), _change(own, 1).alias("c1"))
               .select("*", *[(F.sum(c).over(so_far) - F.col(c)).alias(f"before_{c}") for c in ("c0", "c1")]))
    lowest = [F.min(F.when(F.col("odd") == i, F.struct(F.col(f"before_c{i}").alias("depth"), "row"))).alias(f"lowest{i}") for i in (0, 1)]
    parts = materialize(stepped.groupBy("part").agg(
        F.max("row").alias("last"), *[F.sum(c).alias(c) for c in ("bytes", "quotes", "c0", "c1")], *lowest), "json-depths").orderBy("part").collect()
    if not parts:
        return no_array
    # A stretch begins with an element, so its pieces need no others to be understood.
    starts, inside, depth, stretch, held = [], 0, 0, 0, 0
    for r in parts:
        low, begin = r[f"lowest{inside}"], None
        if starts and low and depth + low["depth"] == 1 and held + r["bytes"] > STRETCH_BYTES:
            begin = low["row"]
        starts.append((r["part"], stretch, begin))
        if begin is not None:
            stretch, held = stretch + 1, 0
        held += r["bytes"]
        depth += r[f"c{inside}"]
        inside = (inside + r["quotes"]) % 2
    starts = F.broadcast(spark.createDataFrame(starts, "part struct<block: bigint, rows: bigint>, stretch bigint, begin bigint"))
    final = F.col("row") == parts[-1]["last"]

    in_order = Window.partitionBy("stretch").orderBy("part", "row").rowsBetween(Window.unboundedPreceding, 0)
    own = F.sum("quotes").over(in_order)
    placed = (pieces.join(starts, "part").withColumn("stretch", F.col("stretch") + F.when(F.col("row") >= F.col("begin"), 1).otherwise(0))
              .select("stretch", "part", "row", "text", "quotes", "depth_0", "depth_1").repartition(tasks, "stretch")
              .select("stretch", "part", "row", "text", ((own - F.col("quotes")) % 2).alias("odd"), _change(own, 0).alias("change")))
    # The first stretch begins before the array's bracket, all others within it.
    before = F.sum("change").over(in_order) - F.col("change") + F.when(F.col("stretch") == 0, 0).otherwise(1)
    begins = placed.select("stretch", "part", "row", "text", ((F.col("odd") == 0) & (before == 1)).cast("int").alias("begins"))
    piece = F.struct("part", "row", F.concat("text", F.when(final, "").otherwise("}")).alias("text"))
    chunks = (begins.select("stretch", F.sum("begins").over(in_order).alias("chunk"), piece.alias("piece"), final.alias("final"))
              .groupBy("stretch", "chunk").agg(F.array_join(F.sort_array(F.collect_list("piece"))["text"], "").alias("text"), F.bool_or("final").alias("final")))
    # The first chunk opens the array and the last closes it; the others begin with a comma. Only the first stretch has a chunk 0.
    opening = F.when(F.col("chunk") == 0, rf"^{BLANK}\[").otherwise(rf"^{BLANK},")
    closing = F.col("final")
    alone = closing & F.col("text").rlike(rf"^{BLANK}\]{BLANK}\z") & (F.col("chunk") > 0)
    inner = F.when(F.regexp_count("text", opening) == 1, F.regexp_replace("text", opening, F.lit("")))
    inner = F.when(~closing, inner).when(inner.rlike(rf"\]{BLANK}\z"), F.regexp_replace(inner, rf"\]{BLANK}\z", ""))
    blank = inner.rlike(rf"^{BLANK}\z")
    whole = F.concat(F.lit("[["), inner, F.lit("],[0]]"))
    read = F.from_json(whole, "array<array<variant>>", {
        "maxStringLen": "2147483647", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    none = F.array().cast("array<variant>")
    elements = (F.when(alone | (blank & (F.col("chunk") == 0)), none).when(~blank & (F.size(read) == 2), F.get(read, F.lit(0))))
    upto = Window.partitionBy("stretch").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    parsed = materialize(
        chunks.select("stretch", "chunk", elements.alias("els"))
        .withColumn("n", F.when(F.col("els").isNotNull(), F.size("els").cast("bigint")))
        .select("stretch", "els", "n", F.sum("n").over(upto).alias("upto")), "json-chunks")
    # A chunk holds one object, and any elements of other kinds before it.
    counts = parsed.groupBy("stretch").agg(F.sum("n").alias("n"), F.bool_or(F.col("n").isNull()).alias("unread")).orderBy("stretch").collect()
    if any(r["unread"] for r in counts):
        return no_array
    begins, before = [], 0
    for r in counts:
        begins.append((r["stretch"], before))
        before += r["n"]
    begins = F.broadcast(spark.createDataFrame(begins, "stretch bigint, begin bigint"))
    return (parsed.join(begins, "stretch").select((F.col("begin") + F.col("upto") - F.col("n")).alias("begin"), F.posexplode("els").alias("at", "el"))
            .select((F.col("begin") + F.col("at")).cast("bigint").alias("pos"), "el"))
