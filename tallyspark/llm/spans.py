"""Where a pattern matches in a text, with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,text:string>"


def spans(text: Column, pattern: str) -> Column:
    """Matches in order, as an array of start, end (exclusive, in characters) and text.

    What lies between matches gives their places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    none = F.array().cast(f"array<{SPAN}>")
    placed = F.aggregate(
        F.arrays_zip(between.alias("gap"), found.alias("match")),
        F.struct(F.lit(0).alias("at"), none.alias("out")),
        lambda state, x: F.when(x["match"].isNull(), state).otherwise(
            F.struct(
                (state["at"] + x["gap"] + F.char_length(x["match"])).alias("at"),
                F.concat(
                    state["out"],
                    F.array(
                        F.struct(
                            (state["at"] + x["gap"]).alias("start"),
                            (state["at"] + x["gap"] + F.char_length(x["match"])).alias("end"),
                            x["match"].alias("text"),
                        )
                    ),
                ).alias("out"),
            )
        ),
        lambda state: state["out"],
    )
    return F.when(F.size(found) > 0, placed).otherwise(none)
