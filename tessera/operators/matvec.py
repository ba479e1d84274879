"""Tagged sparse matrix and vector lines, and matrix-vector products.

Lines are ``M<TAB>row<TAB>col<TAB>value`` cells and ``V<TAB>id<TAB>value`` entries.
Parsing is one projection; products are a left join of cells to the vector on the
column id (a missing entry gives 0), and the step sums products per row with map-side
combining, so rows that receive very many cells are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import is_complete

# A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(kind, row_id, col_id, value, line)``: kind is cell, vector or rejected."""
    fields = F.transform(F.split(F.col(line_col), "\t", -1), lambda f: F.trim(f))
    n = F.size(fields)
    is_cell = F.contains(fields.getItem(0), F.lit("M"))
    raw_value = F.when(is_cell, F.try_element_at(fields, F.lit(4))).otherwise(F.try_element_at(fields, F.lit(3)))
    parsed = F.when(raw_value.rlike(NUMBER_PATTERN), raw_value.cast("double"))
    finite = parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf")))
    ok = F.when(is_cell, n == 4).otherwise(n == 3) & F.coalesce(finite, F.lit(False))
    staged = lines.select(F.col(line_col).alias("line"), fields.alias("_f"), is_cell.alias("_cell"),
                          ok.alias("_ok"), parsed.alias("_v"))
    kind = F.when(~F.col("_ok"), "rejected").when(F.col("_cell"), "cell").otherwise("vector")
    return staged.select(
        kind.alias("kind"),
        F.when(F.col("_ok"), F.try_element_at("_f", F.lit(2))).alias("row_id"),
        F.when(F.col("_ok") & F.col("_cell"), F.try_element_at("_f", F.lit(3))).alias("col_id"),
        F.when(F.col("_ok"), F.col("_v")).alias("value"),
        "line")


def cells(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "cell").select("row_id", "col_id", "value")


def vector(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "vector").select(F.col("row_id").alias("id"), "value")


def cell_products(matrix: DataFrame, vec: DataFrame) -> DataFrame:
    """Each cell times the vector entry of its column; 0 when the column has no entry."""
    v = vec.select(F.col("id").alias("col_id"), F.col("value").alias("_v"))
    return (matrix.join(v, "col_id", "left")
            .select("row_id", "col_id", (F.col("value") * F.coalesce(F.col("_v"), F.lit(0.0))).alias("product")))


def matvec(matrix: DataFrame, vec: DataFrame) -> DataFrame:
    """``(id, value)``: the sum of products per row; rows without cells are absent."""
    return (cell_products(matrix, vec).groupBy("row_id").agg(F.sum("product").alias("value"))
            .withColumnRenamed("row_id", "id"))


def vector_lines(result: DataFrame) -> DataFrame:
    """``V TAB id TAB value`` lines (no leading tab) that :func:`parse_lines` reads back."""
    return result.select("id", "value",
                         F.concat_ws("\t", F.lit("V"), F.col("id"), F.col("value").cast("string")).alias("line"))


def power_iterations(matrix: DataFrame, vec: DataFrame, steps: int, state: str) -> DataFrame:
    """Apply the matrix ``steps`` times; each step is written under ``state`` and resumable.

    The result covers every id seen as a row, column or vector id; ids that receive no
    cells hold 0 after a step.
    """
    spark = matrix.sparkSession
    m = matrix.repartition("col_id").persist(StorageLevel.MEMORY_AND_DISK)
    ids = (m.select(F.col("row_id").alias("id")).union(m.select(F.col("col_id").alias("id")))
           .union(vec.select("id")).distinct()
           .repartition("id").persist(StorageLevel.MEMORY_AND_DISK))
    done = 0
    for i in range(1, steps + 1):
        if is_complete(spark, f"{state}/step={i:05d}"):
            done = i
        else:
            break
    if done == 0:
        current = ids.join(vec, "id", "left").select("id", F.coalesce("value", F.lit(0.0)).alias("value"))
    else:
        current = spark.read.parquet(f"{state}/step={done:05d}")
    while done < steps:
        sums = matvec(m, current)
        nxt = ids.join(sums, "id", "left").select("id", F.coalesce("value", F.lit(0.0)).alias("value"))
        path = f"{state}/step={done + 1:05d}"
        nxt.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
        done += 1
    m.unpersist()
    ids.unpersist()
    return current
