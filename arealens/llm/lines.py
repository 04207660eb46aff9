"""Removal of repeated line runs, by prefix doubling over the lines of whole corpora.

Doubling gives each line position the names of its next 1, 2, 4, ... lines. Suffixes whose first
``m`` lines have one name form an interval of the line suffix array whose common prefix has at
least ``m`` lines. The first suffix of an interval in text order stays; what the others share with it is
a later copy. Names replace the sorted order here, since grouping needs no order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.llm.stages import row_hash, small_side, stored


def _doubled(lines: Column, levels: int) -> Column:
    """For each power of two, (name, size) of that many lines from every position on.

    A block that runs over the end of the text has a size that no run needs.
    """
    single = F.transform(
        lines, lambda line: F.struct(F.xxhash64(line).alias("name"), (F.length(line) + 1).cast("long").alias("size"))
    )

    beyond = F.lit(1 << 40)

    def double(built: Column, step: Column) -> Column:
        last = F.element_at(built, -1)
        pair = F.zip_with(
            last,
            F.slice(last, step + 1, F.size(last)),
            lambda a, b: F.struct(
                F.xxhash64(a["name"], b["name"]).alias("name"), F.coalesce(a["size"] + b["size"], beyond).alias("size")
            ),
        )
        return F.concat(built, F.array(pair))

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(levels)]), F.array(single), double)


def _runs(doubled: Column, levels: int, min_chars: int) -> Column:
    """(first, count, name) of the shortest run of at least ``min_chars`` from every line on and up to every line.

    Together they cover every longer run: a line near its end, with too little text after it,
    lies in the run that ends where the longer one does.
    """
    single = F.element_at(doubled, 1)

    def reach(start: Column, forward: bool) -> Column:
        """The line with which the text from ``start`` on, or back, gets long enough, and the size before it."""

        def jump(state: Column, level: Column) -> Column:
            step = F.call_function("shiftleft", F.lit(1), level)
            block = F.get(F.element_at(doubled, level + 1), state["at"] if forward else state["at"] - step + 1)["size"]
            fits = F.coalesce(state["size"] + block < min_chars, F.lit(False))
            return F.struct(
                F.when(fits, state["at"] + (step if forward else -step)).otherwise(state["at"]).alias("at"),
                F.when(fits, state["size"] + block).otherwise(state["size"]).alias("size"),
            )

        begin = F.struct(start.alias("at"), F.lit(0).cast("long").alias("size"))
        return F.aggregate(F.array(*[F.lit(k) for k in reversed(range(levels + 1))]), begin, jump)

    def onward(first: Column) -> Column:
        end = reach(first, True)
        return F.struct(first.alias("first"), end["at"].alias("last"), end["size"].alias("size"))

    def back(last: Column) -> Column:
        """Its size leaves out the last line: if that is enough text, no run from a line on ends here."""
        end = reach(last, False)
        size = end["size"] + F.get(single, end["at"])["size"] - F.get(single, last)["size"]
        return F.struct(end["at"].alias("first"), last.alias("last"), size.alias("size"))

    def named(run: Column) -> Column:
        count = run["last"] - run["first"] + 1
        level = F.floor(F.log2(count)).cast("int")
        names = F.element_at(doubled, level + 1)
        tail = run["last"] + 1 - F.call_function("shiftleft", F.lit(1), level)
        return F.struct(
            run["first"].alias("first"),
            count.alias("count"),
            F.xxhash64(count, F.get(names, run["first"])["name"], F.get(names, tail)["name"]).alias("name"),
        )

    positions = F.when(F.size(single) > 0, F.sequence(F.lit(0), F.size(single) - 1))
    from_line = F.filter(
        F.transform(positions, onward), lambda run: run["size"] + F.get(single, run["last"])["size"] >= min_chars
    )
    to_line = F.filter(F.transform(positions, back), lambda run: run["size"] >= min_chars)
    return F.transform(F.concat(from_line, to_line), named)


def without_repeated_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 100, drop_emptied: bool = True
) -> DataFrame:
    """Delete later copies of line runs that have ``min_chars`` characters or more.

    A run is any number of neighbouring lines; single long lines count, chance repeats of short
    ones do not. The copy that stays is the first by ``id_col`` and line. Returns the documents with
    all their columns; one that loses every line is dropped unless ``drop_emptied`` is false. Null,
    empty and unrepeated texts stay as they are. Rows alike in every column count as one document.
    """
    key = row_hash([F.col(f"`{c}`") for c in documents.columns], documents)
    levels = max(1, (min_chars - 1).bit_length())
    lines = F.split(F.col(f"`{text_col}`").cast("string"), "\n", -1)
    runs = (
        documents.select(F.col(f"`{id_col}`").alias("id"), key.alias("doc"), lines.alias("lines"))
        .select("id", "doc", _doubled(F.col("lines"), levels).alias("doubled"))
        .select("id", "doc", F.explode(_runs(F.col("doubled"), levels, min_chars)).alias("run"))
        .select("id", "doc", "run.first", "run.count", "run.name")
    )
    runs = stored(runs, "runs")
    place = F.struct("id", "doc", "first")
    intervals = runs.groupBy("name").agg(F.min(place).alias("kept"), F.max(place).alias("last")).filter("kept <> last")
    copies = runs.join(intervals.select("name", "kept"), "name").filter(place != F.col("kept"))
    gone = stored(
        copies.groupBy("doc").agg(F.collect_set(F.struct("first", "count")).alias("runs")).select(
            "doc",
            F.array_distinct(
                F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["first"] + r["count"] - 1)))
            ).alias("gone"),
        ),
        "gone",
    )
    packed = documents.select(key.alias("doc"), F.struct("*").alias("row"), lines.alias("lines"))
    packed = packed.join(small_side(gone, F.size("gone")), "doc", "left")
    rest = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone")), lambda at: F.get(F.col("lines"), at)
    )
    cut = packed.withColumn("rest", F.when(F.col("gone").isNotNull(), rest))
    if drop_emptied:
        cut = cut.filter("rest is null or size(rest) > 0")
    text = F.when(F.col("rest").isNotNull(), F.array_join("rest", "\n")).otherwise(F.col(f"row.`{text_col}`"))
    return cut.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in documents.columns])
