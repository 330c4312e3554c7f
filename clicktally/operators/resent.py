"""Log files whose end repeats their beginning, as a collector leaves them that was restarted and sent the file's head again.

The question for each file is how many of its last lines equal as many of its first lines.  Every line gets the hash of
all lines up to it, built so that the hash of any stretch follows from two of them.  One join then compares every possible
end with its beginning, and the work stays in proportion to the lines, whatever they repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.session import written

#: Two prime moduli with a base each; together they tell stretches apart like a hash of 62 bits.
_HASHES = {"a": (2_147_483_647, 1_103_515_245), "b": (2_147_483_629, 69_069)}
_PLACE_BITS = 31


def _power(base: int, exponent: Column, modulus: int) -> Column:
    """``base ** exponent % modulus``, from the bits of the exponent."""
    factors = [
        F.when(exponent.bitwiseAND(F.lit(1 << bit)) != 0, F.lit(pow(base, 1 << bit, modulus))).otherwise(1).cast("bigint")
        for bit in range(_PLACE_BITS)
    ]
    return F.aggregate(F.array(*factors), F.lit(1).cast("bigint"), lambda product, factor: product * factor % modulus)


def resent_heads(lines: DataFrame) -> DataFrame:
    """``(file_name, line_id, length)``: the line from which a file repeats its head, and how many lines that head has.

    Empty lines are left out and equal neighbours count as one.  The longest repeated head counts, up to half of the file.
    """
    in_order = Window.partitionBy("file_name").orderBy("line_id")
    rows = lines.where("value <> ''").select("file_name", "line_id", F.xxhash64("value").alias("line"))
    rows = rows.withColumn("earlier", F.lag("line").over(in_order)).where("earlier is null or earlier <> line")
    rows = rows.withColumn("place", F.row_number().over(in_order).cast("bigint"))
    for name, (modulus, base) in _HASHES.items():
        # The line's hash is hashed again, so that both moduli see different bits of it.
        value = F.pmod(F.xxhash64("line", F.lit(name)), F.lit(modulus))
        rows = rows.withColumn(f"power_{name}", _power(base, F.col("place"), modulus))
        rows = rows.withColumn(f"upto_{name}", value * F.col(f"power_{name}") % modulus)
    rows = rows.select(
        "file_name",
        "place",
        F.lead("line_id").over(in_order).alias("next_line"),
        *(f"power_{name}" for name in _HASHES),
        *((F.sum(f"upto_{name}").over(in_order) % modulus).alias(f"upto_{name}") for name, (modulus, _) in _HASHES.items()),
    )
    rows = written(rows, "line-hashes")

    whole = rows.groupBy("file_name").agg(F.max(F.struct("place", *(f"upto_{name}" for name in _HASHES))).alias("whole"))
    rows = rows.join(whole, "file_name")
    heads = rows.where("place * 2 <= whole.place").select(
        "file_name", F.col("place").alias("length"), *(F.col(f"upto_{name}").alias(f"head_{name}") for name in _HASHES)
    )
    ends = rows.where("place * 2 >= whole.place").withColumn("length", F.col("whole.place") - F.col("place"))
    same = F.lit(True)
    for name, (modulus, _) in _HASHES.items():
        end = F.pmod(F.col(f"whole.upto_{name}") - F.col(f"upto_{name}"), F.lit(modulus))
        same &= end == F.col(f"head_{name}") * F.col(f"power_{name}") % modulus
    found = ends.join(heads, ["file_name", "length"]).where(same)
    longest = found.groupBy("file_name").agg(F.max(F.struct("length", "next_line")).alias("found"))
    return longest.select("file_name", F.col("found.next_line").alias("line_id"), "found.length")


def resent_lines(lines: DataFrame) -> DataFrame:
    """The lines of every file from its repeated head on, with all their columns."""
    # Written first, so that Spark knows how small it is.
    starts = written(resent_heads(lines), "resent-heads").select("file_name", F.col("line_id").alias("from_line"))
    return lines.join(starts, "file_name").where("line_id >= from_line").select(*lines.columns)
